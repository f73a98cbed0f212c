"""Helpers for capturing and inspecting the physical plans of a job's writes."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from threading import Lock
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def get_plan_text(df):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextmanager
def written_plans():
    """Capture the plans of writes in the block, yielding a lookup function by table name."""
    captured, lock = [], Lock()

    def with_plan_capture(write):
        def wrapper(writer, path, **options):
            with lock:
                captured.append((path, get_plan_text(writer._df)))
            return write(writer, path, **options)

        return wrapper

    methods = {
        name: with_plan_capture(getattr(DataFrameWriter, name))
        for name in ("save", "parquet")
    }
    with patch.multiple(DataFrameWriter, **methods):
        yield lambda table="": [plan for path, plan in captured if f"{table}/" in path]


def parse_shuffles(plan):
    """Return the input columns and partition count of each shuffle in the plan."""
    matches = re.findall(r"\) Exchange\nInput.*?: (.*)\nArguments: .*, (\d+)\),", plan)
    return [
        (set(re.findall(r"(\w+)#", columns)), int(num_partitions))
        for columns, num_partitions in matches
    ]


def count_shuffles_with_columns(plan, *column_names):
    return sum(columns >= set(column_names) for columns, _ in parse_shuffles(plan))


def fewest_pieces(plan):
    return min(num_partitions for _, num_partitions in parse_shuffles(plan))
