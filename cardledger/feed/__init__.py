"""Ingestion, profile history and monitoring for the card processor's profile feed."""
