"""Whole jobs: training recipes and the named queries over a folder of tables."""
