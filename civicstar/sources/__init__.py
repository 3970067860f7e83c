"""civicstar.sources"""
