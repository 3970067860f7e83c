"""civicstar.plans"""
