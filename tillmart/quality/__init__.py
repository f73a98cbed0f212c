"""Read-only data-quality checks that return their findings as DataFrames."""
