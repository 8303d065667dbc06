"""Reusable distributed operators that take and return DataFrames."""
