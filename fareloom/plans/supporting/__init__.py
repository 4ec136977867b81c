"""Supporting tables: fuel and consumer prices, population, geography and code lookups."""
