"""Whole queries: each function takes DataFrames and returns one lazy plan."""
