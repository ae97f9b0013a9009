"""Incremental updates to the client dimension from the daily feed."""
