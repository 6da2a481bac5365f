"""Readers for the input tables, the published occupancy feed and the weather API responses."""
