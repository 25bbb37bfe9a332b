"""Reusable DataFrame operators; every function maps DataFrames to a DataFrame."""
