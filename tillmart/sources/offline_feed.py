"""Parser for the store sales feed: CSV lines, each paired with its source file's header."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.forms import parse_amount, parse_date, parse_integer
from tillmart.operators.rows import evaluate_once, all_not_null
from tillmart.sources.csv_lines import parse_csv_lines
from tillmart.sources.violations import (
    DUPLICATE,
    UNKNOWN,
    field_violation,
    record_violations,
    violation,
)

_TEXT_FIELDS = ("store_id", "transaction_id", "customer_id", "product_id")
_PARSED_FIELDS = {
    "quantity": parse_integer,
    "price": parse_amount,
    "transaction_date": parse_date,
}

OFFLINE_FIELDS = (*_TEXT_FIELDS, *_PARSED_FIELDS)


def offline_records(lines: DataFrame) -> DataFrame:
    """Parse store sales into the `Feed` record schema, using `line_id` as `record_no`.

    Values are mapped by header name, so column order does not matter. Empty lines are skipped.
    Duplicates are kept because most callers can deduplicate without an extra shuffle.
    """
    cells = F.col("cells")
    typed_cols = {name: cells[name] for name in _TEXT_FIELDS}
    typed_cols |= {
        name: parse(F.trim(cells[name])) for name, parse in _PARSED_FIELDS.items()
    }

    is_well_formed = all_not_null(*OFFLINE_FIELDS) & (
        F.size("names") == len(OFFLINE_FIELDS)
    )

    def validate_field(name: str) -> Column:
        occurrences = F.size("names") - F.size(F.array_remove("names", name))
        value_violation = field_violation(
            name, occurrences > 0, cells[name], F.col(name)
        )
        return F.when(occurrences > 1, violation(name, DUPLICATE)).otherwise(
            value_violation
        )

    violations = record_violations(
        map(validate_field, OFFLINE_FIELDS),
        F.transform(
            F.array_except("names", F.lit(list(OFFLINE_FIELDS))),
            lambda name: violation(name, UNKNOWN),
        ),
    )
    return (
        evaluate_once(parse_csv_lines(lines, OFFLINE_FIELDS), typed_cols)
        .withColumns({"readable": cells.isNotNull(), "well_formed": is_well_formed})
        .select(
            "file_id",
            F.col("line_id").alias("record_no"),
            "received_at",
            *OFFLINE_FIELDS,
            "readable",
            "well_formed",
            violations.alias("violations"),
            "raw_text",
        )
    )
