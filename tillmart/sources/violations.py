"""Rule names, schema and helpers that all feeds use to report validation failures."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

VIOLATIONS_SCHEMA = "array<struct<field: string, rule: string, bad_value: string>>"

UNREADABLE = "unreadable"
MISSING = "missing"
UNKNOWN = "unknown"
NULL = "null"
MALFORMED = "malformed"
DUPLICATE = "duplicate"


def violation(
    field: Column | str | None, rule: str, bad_value: Column | None = None
) -> Column:
    fields = {"field": field, "rule": rule, "bad_value": bad_value}
    return F.struct(
        *(F.lit(value).cast("string").alias(name) for name, value in fields.items())
    )


def field_violation(
    name: str, is_present: Column, raw: Column, parsed: Column
) -> Column:
    """Check an expected field's raw and parsed values; return a violation, or null if valid."""
    return (
        F.when(~is_present, violation(name, MISSING))
        .when(raw.isNull(), violation(name, NULL))
        .when(parsed.isNull(), violation(name, MALFORMED, raw))
    )


def record_violations(field_checks: Iterable[Column], unknown_fields: Column) -> Column:
    """Return all violations for a record, skipping the checks when `well_formed` is true."""
    return (
        F.when(F.col("well_formed"), F.array().cast(VIOLATIONS_SCHEMA))
        .when(
            F.col("readable"),
            F.concat(F.array_compact(F.array(*field_checks)), unknown_fields),
        )
        .otherwise(F.array(violation(None, UNREADABLE)))
    )
