"""Input data quality checks: corrupt files, missing periods, wrong units and mismatched records."""
