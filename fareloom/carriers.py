"""Carrier and ticket sample reference data that is not available in the source tables."""

# The two carriers whose merger the panel is designed to study.
FOCUS_CARRIERS = ("UA", "AA")

# Carrier codes by business model.
LOW_COST_CARRIERS = ("WN", "NK", "F9", "G4", "SY", "B6")
LEGACY_CARRIERS = ("UA", "AA", "DL", "AS")

# Carriers with a dedicated indicator column in the panel.
FLAGGED_CARRIERS = ("UA", "AA", "DL", "WN")

# Hub airports (IATA codes) of each carrier.
CARRIER_HUBS = {
    "UA": ("ORD", "IAH", "DEN", "SFO", "EWR", "LAX", "IAD"),
    "AA": ("DFW", "ORD", "MIA", "CLT", "PHL", "PHX", "LAX", "JFK", "BOS"),
    "DL": ("ATL", "DTW", "MSP", "SLC", "SEA", "JFK", "LAX", "BOS"),
    "WN": ("DAL", "HOU", "MDW", "BWI", "PHX", "LAS", "DEN", "OAK"),
    "AS": ("SEA", "PDX", "SFO", "LAX", "ANC"),
    "B6": ("JFK", "BOS", "FLL", "LGB", "SJC"),
    "NK": ("FLL", "MCO", "LAS", "DTW", "ORD"),
}

# Service classes that count as scheduled capacity, and the superset retained by traffic loads.
SCHEDULED_CLASSES = ("F", "G")
LOADED_CLASSES = ("F", "G", "L", "Y", "C", "J", "K")

# Tickets are a 10% sample; multiply sampled passengers by this factor to estimate the total.
SAMPLE_EXPANSION = 10
