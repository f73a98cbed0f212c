"""Warehouse initialization."""

from __future__ import annotations

from datetime import datetime

from tillmart.plans.outcome import LoadResult
from tillmart.plans.products import seed_products
from tillmart.schemas import DERIVED_TABLES, STORED_TABLES
from tillmart.storage.warehouse import Warehouse


def set_up(warehouse: Warehouse, run_at: datetime) -> LoadResult:
    """Create the mart's eight tables if they do not exist, then seed the initial products."""
    for spec in (*STORED_TABLES, *DERIVED_TABLES):
        warehouse.table(spec).create()
    return seed_products(warehouse, run_at)
