"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import at, frame
from tests.compare import to_sorted_tuples
from tests.interference import session_settings
from tillmart.functions import clock, forms, text
from tillmart.functions.clock import LoadWindow
from tillmart.functions.json_arrays import parse_json_array
from tillmart.functions.money import SpendTiers


def apply_column_function(function, inputs, data_type="string"):
    df = frame(f"value {data_type}", [(value,) for value in inputs])
    return dict(
        to_sorted_tuples(df.select("value", function(F.col("value")).alias("result")))
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            forms.parse_integer,
            {"007": 7, "-2147483648": -(2**31)},
            ["2147483648", "+1", "1.0", "1e2", " 1", "1\n", "٣", "-", ""],
        ),
        (
            forms.parse_amount,
            {
                "-0.5": Decimal("-0.5"),
                "1.2300": Decimal("1.23"),
                "9" * 16: Decimal("9" * 16),
            },
            ["1.005", "1" + "0" * 16, "1.", ".5", "1e2", "NaN", "1,5"],
        ),
        (
            forms.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2025-02-29",
                "2025-2-3",
                "2025-02-03 00:00:00",
                "03/02/2025",
                "0000-01-01",
            ],
        ),
        (
            forms.parse_offset_time,
            {"2025-02-03 21:40:05 -0500": datetime(2025, 2, 4, 2, 40, 5, tzinfo=UTC)},
            [
                "2025-02-03 21:40:05",
                "2025-02-03 24:00:00 +0700",
                "2025-02-03 21:40:05 +07:00",
            ],
        ),
        (
            forms.parse_local_time,
            {"2025-02-03 06:00:00": datetime(2025, 2, 2, 23, tzinfo=UTC)},
            [
                "2025-02-03",
                "2025-02-03T06:00:00",
                "2025-02-03 06:00:60",
                "2025-02-03 06:00:00 ",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_format(parse, accepted, refused):
    expected = {**accepted, **dict.fromkeys([*refused, None])}
    assert apply_column_function(parse, expected) == expected


def test_csv_fields_round_trips_csv_writer_output():
    rng, expected = random.Random(1), {}
    for _ in range(300):
        fields = ["".join(rng.choices('a ,"é\n', k=rng.randrange(4))) for _ in range(3)]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(fields)
        expected[buffer.getvalue().removesuffix("\r\n")] = fields
    assert apply_column_function(text.csv_fields, expected) == expected


def test_csv_fields_rejects_malformed_quoting():
    assert not any(
        apply_column_function(
            text.csv_fields, ['a"b,c', '"a,b', '"a"b,c', ' "a",b']
        ).values()
    )


def test_csv_fields_parses_long_line_without_truncation():
    line = '"' + 'x""' * 100_000 + '",end'
    assert apply_column_function(text.csv_fields, [line]) == {
        line: ['x"' * 100_000, "end"]
    }


def test_parse_json_array_accepts_only_single_valid_array():
    invalid = [
        "[1] [2]",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "[1",
        "['a']",
        "[NaN]",
        "{}",
        "null",
        "",
        None,
    ]
    expected = {" [ ] ": 0, '[1, null, {"a": [2]}]\n': 3, **dict.fromkeys(invalid)}
    assert (
        apply_column_function(
            lambda body: F.array_size(parse_json_array(body)), expected
        )
        == expected
    )


def test_arrays_with_rejected_elements_parse_iff_valid_json():
    rng, expected = random.Random(0), {}
    valid_json = '[{"a": 1, "a": [true, {}, -2.5e3]}, "x,\\"]", [[], {"b": null}], 1E2]'
    for _ in range(3_000):
        pos = rng.randrange(len(valid_json) + 1)
        body = (
            valid_json[:pos]
            + rng.choice(["", *'[]{}:,"1e.\\ '])
            + valid_json[pos + rng.randrange(4) :]
        )
        try:
            expected[body] = len(json.loads(body))
        except ValueError:
            expected[body] = None
    assert (
        apply_column_function(
            lambda body: F.array_size(parse_json_array(body)), expected
        )
        == expected
    )


def test_fold_only_trims_spaces_and_lowercases_ascii():
    assert apply_column_function(text.fold, [" ZOË\t "]) == {" ZOË\t ": "zoË\t"}


def test_spend_tier_upper_bounds_are_inclusive():
    tiers = {
        "-1": "Low",
        "500": "Low",
        "500.01": "Medium",
        "2000": "Medium",
        "2000.01": "High",
    }
    expected = {None: None, **{Decimal(spend): tier for spend, tier in tiers.items()}}
    assert apply_column_function(SpendTiers().of, expected, "decimal(18,2)") == expected


def test_business_date_rolls_over_at_local_midnight():
    expected = {
        datetime(2024, 12, 22, 16, 59, 59, 999_999, UTC): date(2024, 12, 22),
        datetime(2024, 12, 22, 17, tzinfo=UTC): date(2024, 12, 23),
        datetime(1969, 12, 31, 16, 59, 59, 999_999, UTC): date(1969, 12, 31),
    }
    assert apply_column_function(clock.local_date, expected, "timestamp") == expected


def test_session_config_overrides_business_timezone(spark):
    expected = {date(2024, 7, 1): datetime(2024, 7, 1, 4, tzinfo=UTC)}
    with session_settings(spark, {clock.TIMEZONE_CONF_KEY: "America/New_York"}):
        assert apply_column_function(clock.day_start, expected, "date") == expected


def test_load_window_bounds_override_defaults_independently():
    run_at = at("2024-12-22 05:30")
    day_before = at("2024-12-21 05:30")
    override = at("2024-12-22")
    assert LoadWindow(run_at).bounds() == (day_before, run_at)
    assert LoadWindow(run_at, start=date(2024, 12, 22)).bounds() == (override, run_at)
    assert LoadWindow(run_at, end=datetime(2024, 12, 22)).bounds() == (
        day_before,
        override,
    )
