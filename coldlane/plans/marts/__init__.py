"""Staging views and reporting marts."""
