"""Geospatial analysis of tracks, shipping lanes and incidents."""
