"""civicstar.functions"""
