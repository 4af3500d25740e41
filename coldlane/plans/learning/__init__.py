"""Fitted machine learning models."""
