"""Operators: pure functions from a snapshot of hotel tables to DataFrames."""
