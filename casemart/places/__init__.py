"""Geospatial analysis of requests: neighborhoods, hotspots and incident matching."""
