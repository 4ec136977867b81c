"""General-purpose DataFrame operators that Spark lacks or that handle key skew poorly in Spark."""
