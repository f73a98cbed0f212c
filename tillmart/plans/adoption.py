"""Validate externally written tables and register them in the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.operators.rows import labels_where, all_not_null, union_all
from tillmart.plans.outcome import PublishRefused, report_findings
from tillmart.quality.keys import find_duplicate_keys
from tillmart.schemas import TableSpec
from tillmart.sources.violations import DUPLICATE, NULL
from tillmart.storage.warehouse import Warehouse

ADOPTION_FINDINGS = TableSpec(
    "adoption_findings",
    "table_name string, key_value string, column_name string, rule string, row_count bigint",
    key=("table_name", "key_value", "column_name", "rule"),
)


def find_constraint_violations(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Count the rows that violate not-null or unique key constraints, per key."""
    (key,) = spec.key
    required_cols = [field.name for field in spec.schema if not field.nullable]
    nulls_df = (
        df.filter(~all_not_null(*required_cols))
        .withColumn(
            "column_name",
            F.explode(labels_where({name: F.isnull(name) for name in required_cols})),
        )
        .groupBy(
            F.col(key).alias("key_value"), "column_name", F.lit(NULL).alias("rule")
        )
        .agg(F.count("*").alias("row_count"))
    )
    duplicates_df = find_duplicate_keys(
        df.filter(F.isnotnull(key)), F.col(key)
    ).withColumns({"column_name": F.lit(key), "rule": F.lit(DUPLICATE)})
    return nulls_df.unionByName(duplicates_df).withColumn(
        "table_name", F.lit(spec.name)
    )


def adopt_tables(
    warehouse: Warehouse, locations: Mapping[TableSpec, str], strict: bool = False
) -> DataFrame:
    """Validate the Parquet tables at `locations`, register them in place, and return the findings.

    Nothing is registered if any table's columns or types differ from its declared schema. If
    `strict`, tables with findings are skipped. Tables already in the warehouse are left unchanged.
    """
    tables = {
        spec: _read_with_schema_check(warehouse.spark, spec, path)
        for spec, path in locations.items()
    }
    violations_df = union_all(
        *(find_constraint_violations(spec, df) for spec, df in tables.items())
    )
    report_findings(warehouse, ADOPTION_FINDINGS, violations_df)
    findings_df = warehouse.read(ADOPTION_FINDINGS)
    rejected_tables = (
        findings_df.select("table_name").distinct().collect() if strict else []
    )
    for spec, path in locations.items():
        if (spec.name,) not in rejected_tables:
            warehouse.table(spec).create(adopt=path)
    return findings_df


def _read_with_schema_check(
    spark: SparkSession, spec: TableSpec, path: str
) -> DataFrame:
    df = spark.read.option("mergeSchema", True).parquet(path)
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in spec.schema
    }
    if differences := sorted(expected_dtypes ^ set(df.dtypes)):
        raise PublishRefused(
            f"{path} and the declared {spec.name} differ in {differences}"
        )
    return df
