"""Scoring operators that take and return DataFrames and do not handle file paths."""
