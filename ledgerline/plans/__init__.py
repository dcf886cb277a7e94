"""Whole jobs: each takes a Spark session and a folder of tables."""
