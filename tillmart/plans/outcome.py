"""Load results and reporting of data quality findings."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillmart.schemas import TableSpec
from tillmart.storage.table import TableVersion
from tillmart.storage.warehouse import Warehouse

_log = logging.getLogger("tillmart")


class PublishRefused(RuntimeError):
    """Raised when a strict load has findings. The target table is left unchanged."""


@dataclass(frozen=True)
class LoadResult:
    """The table version after a load, and the number of rejected inputs or audit findings."""

    version: TableVersion
    findings: int = 0

    def read(self) -> DataFrame:
        return self.version.read()


def log_findings(
    warehouse: Warehouse, spec: TableSpec, findings: DataFrame | TableVersion
) -> int:
    """Return the number of findings, logging their table path if there are any."""
    count = findings.count()
    if count:
        _log.info("%d findings in %s", count, warehouse.path(spec.name))
    return count


def report_findings(
    warehouse: Warehouse, spec: TableSpec, findings: DataFrame, strict: bool = False
) -> int:
    """Overwrite the findings table and return its row count. If `strict`, raise on any finding."""
    written = warehouse.table(spec).version().replace(findings)
    count = log_findings(warehouse, spec, written)
    if strict and count:
        raise PublishRefused(
            f"{count} findings in {warehouse.path(spec.name)}, such as {written.read().first()}"
        )
    return count
