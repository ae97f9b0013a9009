"""Migrate tables exported from other SQL systems into typed tables, using their column declarations."""
