"""Read input tables, archives and text files, and write results as Parquet."""
