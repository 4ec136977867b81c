"""Load zipped period files into typed tables."""
