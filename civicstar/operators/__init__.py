"""civicstar.operators"""
