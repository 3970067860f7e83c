"""civicstar.streaming"""
