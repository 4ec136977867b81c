"""Carriers' flight networks: fleets, airports, entry and exit, and paths between cities."""
