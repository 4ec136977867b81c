"""Market analysis: geography, size, concentration and fares."""
