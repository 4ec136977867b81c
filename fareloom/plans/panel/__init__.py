"""The carrier-market-quarter panels: fares, capacity, costs, hubs and their combination."""
