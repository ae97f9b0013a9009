"""Relational operators that are resilient to data skew."""
