"""Ingestion, publishing and monitoring for the readings topic."""
