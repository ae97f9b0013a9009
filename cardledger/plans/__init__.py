"""Transformations shared across jobs, so that each business rule is defined once.

All take and return DataFrames and perform no writes.
"""
