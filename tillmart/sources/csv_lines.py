"""Parse CSV lines against their file's header, mapping values by name rather than position."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.text import csv_fields, drop_carriage_return


def header_names() -> Column:
    """Return the column names in `header_text`, or null if it is not valid CSV."""
    return csv_fields(drop_carriage_return(F.col("header_text")))


def parse_csv_lines(lines: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Parse non-empty lines, adding `raw_text`, `names` (the header columns) and `cells`.

    `cells` is a struct with one string per entry in `field_names`, null if missing or empty.
    The struct itself is null unless the line and header are valid CSV with the same field count.
    """

    def extract_field(name: str) -> Column:
        index = F.array_position("names", name).cast("int") - 1
        return F.nullif(F.get("values", index), F.lit("")).alias(name)

    is_readable = F.array_size("names") == F.array_size("values")
    return (
        lines.withColumn("raw_text", drop_carriage_return(F.col("line_text")))
        .filter(F.col("raw_text") != "")
        .withColumns({"names": header_names(), "values": csv_fields(F.col("raw_text"))})
        .withColumn(
            "cells", F.when(is_readable, F.struct(*map(extract_field, field_names)))
        )
        .drop("values")
    )
