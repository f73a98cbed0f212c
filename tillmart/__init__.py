"""A retail sales mart on Spark: ETL, SCD Type 2, quality checks, reports, streaming and models."""
