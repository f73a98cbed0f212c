"""Parser for the online sales feed, where each file contains one JSON array of orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions.arrays import let
from tillmart.functions.forms import parse_amount, parse_json_amount, parse_offset_time
from tillmart.functions.json_arrays import parse_json_array, to_json_text, get_raw_text
from tillmart.functions.money import AMOUNT_TYPE
from tillmart.operators.rows import evaluate_once, all_not_null
from tillmart.sources.violations import (
    UNKNOWN,
    field_violation,
    record_violations,
    violation,
)


def _parse_json_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_json_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))


def _parse_json_amount(value: Column) -> Column:
    """Parse a JSON number in any notation as an amount with at most two decimal places."""
    variant_type = F.schema_of_variant(value)
    return (
        F.when(variant_type.startswith("DECIMAL"), parse_amount(value.cast("string")))
        .when(variant_type == "BIGINT", value.try_cast(AMOUNT_TYPE))
        .when(
            variant_type == "ARRAY<STRING>", let(get_raw_text(value), parse_json_amount)
        )
    )


def _parse_json_timestamp(value: Column) -> Column:
    return parse_offset_time(value.try_cast("string"))


ONLINE_FIELDS = {
    "order_id": _parse_json_string,
    "customer_id": _parse_json_string,
    "product_id": _parse_json_string,
    "quantity": _parse_json_integer,
    "price": _parse_json_amount,
    "order_date": _parse_json_timestamp,
}


def explode_online_files(files: DataFrame) -> DataFrame:
    """Explode each file into one row per array element, with a `fields` map keyed by name.

    An unreadable file produces one row with `readable` false, a null `record_no` and its text in
    `unreadable_body`. An object that cannot be stored as a variant is also marked unreadable,
    without affecting other elements. Values remain variants to distinguish the number 7 from the
    string "7".
    """
    parsed_files = files.withColumn("elements", parse_json_array(F.col("body")))
    is_readable = F.col("elements").isNotNull()
    is_unparsed_object = get_raw_text(F.col("element")).startswith("{")
    fields = F.col("element").try_cast("map<string, variant>")
    return (
        parsed_files.select(
            "file_id",
            "received_at",
            is_readable.alias("readable"),
            F.when(~is_readable, F.col("body")).alias("unreadable_body"),
            "elements",
        )
        .select("*", F.posexplode_outer("elements").alias("index", "element"))
        .filter(F.isnotnull("index") | ~F.col("readable"))
        .withColumn("record_no", F.col("index") + 1)
        .withColumn("readable", F.coalesce(~is_unparsed_object, "readable"))
        .withColumn(
            "fields", F.coalesce(fields, F.create_map().cast("map<string, variant>"))
        )
        .drop("elements", "index")
    )


def online_records(files: DataFrame) -> DataFrame:
    """Parse orders into the `Feed` record schema. Invalid values never fail the read."""
    fields = F.col("fields")
    typed_cols = {name: parse(fields[name]) for name, parse in ONLINE_FIELDS.items()}
    is_well_formed = all_not_null(*ONLINE_FIELDS) & (
        F.size(fields) == len(ONLINE_FIELDS)
    )

    def to_text(value: Column) -> Column:
        return F.when(~F.is_variant_null(value), to_json_text(value))

    violations = record_violations(
        [
            field_violation(
                name, fields[name].isNotNull(), to_text(fields[name]), F.col(name)
            )
            for name in ONLINE_FIELDS
        ],
        F.transform(
            F.filter(
                F.map_entries(fields), lambda field: ~field.key.isin(*ONLINE_FIELDS)
            ),
            lambda field: violation(field.key, UNKNOWN, to_text(field.value)),
        ),
    )
    return (
        evaluate_once(explode_online_files(files), typed_cols)
        .withColumn("well_formed", is_well_formed)
        .select(
            "file_id",
            "record_no",
            "received_at",
            *ONLINE_FIELDS,
            "readable",
            "well_formed",
            violations.alias("violations"),
            F.coalesce("unreadable_body", to_json_text(F.col("element"))).alias(
                "raw_text"
            ),
        )
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the files whose body is not exactly one JSON array."""
    return files.filter(parse_json_array(F.col("body")).isNull())
