"""Runnable jobs: read tables from a folder, run operators, return DataFrames."""
