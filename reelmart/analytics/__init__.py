"""Analytical queries over the star schema and its source feeds."""
