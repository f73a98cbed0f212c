"""Tests for reading raw feed data from tables and files, using synthetic bad records."""

import json
import os
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import (
    CSV_HEADER,
    CsvLine,
    JsonFile,
    at,
    make_csv_line,
    frame,
    json_file,
    make_json_order,
)
from tests.compare import column, to_sorted_tuples
from tests.interference import session_settings
from tillmart.quality.feeds import find_feed_violations
from tillmart.quality.queries import validate_online_files
from tillmart.schemas import CUSTOMER_SNAPSHOTS, OFFLINE_LINES, ONLINE_FILES
from tillmart.sources.drop_folder import LINE_IDS_PER_FILE, DropFolder
from tillmart.sources.feeds import OFFLINE_FEED, ONLINE_FEED
from tillmart.sources.queries import UNREADABLE_FILES, read_online_json


def test_json_violations_report_record_field_rule_and_value():
    wrong_case_order = make_json_order("B")
    wrong_case_order["Price"] = wrong_case_order.pop("price")
    files = [
        json_file(
            1,
            make_json_order("A"),
            wrong_case_order,
            make_json_order(7, quantity="2", customer_id=None),
        ),
        JsonFile(2, body='[{"order_id": '),
        JsonFile(3, body="[]"),
    ]
    assert to_sorted_tuples(
        find_feed_violations(ONLINE_FEED, frame(ONLINE_FILES, files))
    ) == [
        (1, 2, "Price", "unknown", "10"),
        (1, 2, "price", "missing", None),
        (1, 3, "customer_id", "null", None),
        (1, 3, "order_id", "malformed", "7"),
        (1, 3, "quantity", "malformed", '"2"'),
        (2, None, None, "unreadable", None),
    ]


def test_non_object_json_element_reports_all_fields_missing():
    violations_df = find_feed_violations(
        ONLINE_FEED, frame(ONLINE_FILES, [json_file(1, None, "text", [1])])
    )
    assert column(violations_df, "rule") == ["missing"] * 18


def test_json_numbers_are_validated_by_literal_format():
    literals = ["2", "2.0", "2e0", "1.250", "1.25e-1", "2147483648", "1e30", "true"]
    elements = ", ".join(
        f'{{"quantity": {literal}, "price": {literal}}}' for literal in literals
    )
    records_df = ONLINE_FEED.records(
        frame(ONLINE_FILES, [JsonFile(1, body=f"[{elements}]")])
    )
    _, quantities, prices = zip(
        *to_sorted_tuples(records_df.select("record_no", "quantity", "price"))
    )
    assert quantities == (2, None, None, None, None, None, None, None)
    assert prices == (2, 2, 2, 1.25, None, 2147483648, None, None)


def test_prices_are_parsed_as_exact_decimals_without_rounding():
    expected = {
        "1234567890123456.78e0": Decimal("1234567890123456.78"),
        "9.99999999999999999e15": Decimal("9999999999999999.99"),
        "-1250E-3": Decimal("-1.25"),
        "0e999999999999": 0,
        "7." + "0" * 1_100: 7,
        **dict.fromkeys(
            ["1.0000000000000000001e0", "1e-400", "1e16", "1e400", "1" * 1_100]
        ),
    }
    body = json.dumps([make_json_order("1e5", price="?")] * len(expected)).replace(
        '"?"', "%s"
    )
    files_df = frame(ONLINE_FILES, [JsonFile(1, body=body % tuple(expected))])
    records_df = ONLINE_FEED.records(files_df).select("record_no", "order_id", "price")
    assert [row[1:] for row in to_sorted_tuples(records_df)] == [
        ("1e5", price) for price in expected.values()
    ]
    invalid_literals = [literal for literal, price in expected.items() if price is None]
    assert [
        row[-1] for row in to_sorted_tuples(find_feed_violations(ONLINE_FEED, files_df))
    ] == invalid_literals


def test_unparseable_json_element_does_not_affect_other_elements():
    unparseable = ['{"price":1,"price":2}', '{"a":' + "[" * 1_500 + "]" * 1_500 + "}"]
    unparseable.append('{"%s":1}' % ("n" * 60_000))
    body = json.dumps([make_json_order('A,"]'), "?", make_json_order("B")], indent=2)
    files = [
        JsonFile(n, body=body.replace('"?"', text))
        for n, text in enumerate(unparseable)
    ]
    records_df = ONLINE_FEED.records(frame(ONLINE_FILES, files))
    valid_df = records_df.filter("well_formed").select("record_no", "order_id")
    assert to_sorted_tuples(valid_df) == [(1, 'A,"]')] * 3 + [(3, "B")] * 3
    invalid_df = records_df.filter("not well_formed").select(
        "file_id", "violations.rule", "raw_text"
    )
    assert to_sorted_tuples(invalid_df) == [
        (n, ["unreadable"], text) for n, text in enumerate(unparseable)
    ]


@pytest.mark.parametrize(
    "feed", [ONLINE_FEED, OFFLINE_FEED], ids=lambda feed: feed.name
)
def test_record_is_well_formed_iff_it_has_no_violations(odd_rows, feed):
    duplicate_field_rows = {
        ONLINE_FILES: [JsonFile(-1, body='[{"price": 1, "price": 1}]')],
        OFFLINE_LINES: [
            CsvLine(
                -1,
                header_text=f"{CSV_HEADER},{name}",
                line_text=f"{make_csv_line('T1')},1",
            )
            for name in (*CSV_HEADER.split(","), "")
        ],
    }
    raw_df = frame(
        feed.deliveries,
        odd_rows[feed.deliveries] + duplicate_field_rows[feed.deliveries],
    )
    flags_df = feed.records(raw_df).selectExpr(
        "well_formed", "size(violations) = 0 as clean"
    )
    assert set(to_sorted_tuples(flags_df)) == {(True, True), (False, False)}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_violations_match_invalid_records_and_unreadable_files(
    spark, warehouse, request, tables
):
    data_dir = request.getfixturevalue(tables)
    key_columns = ["file_id", "record_no"]
    invalid_df = (
        read_online_json(spark, data_dir, warehouse.root)
        .filter("not well_formed")
        .select(key_columns)
    )
    unreadable_keys = [
        (file_id, None)
        for file_id in column(warehouse.read(UNREADABLE_FILES), "file_id")
    ]
    violations_df = validate_online_files(spark, data_dir).select(key_columns)
    assert set(to_sorted_tuples(violations_df)) == {
        *to_sorted_tuples(invalid_df),
        *unreadable_keys,
    }


def test_csv_values_are_mapped_by_header_name():
    header = 'transaction_date,"price",quantity,product_id,customer_id,transaction_id,store_id\r'
    line = CsvLine(
        1, header_text=header, line_text='2025-02-03 ,12.5, -2,"P,""1""", C1,T1,S1\r'
    )
    records_df = OFFLINE_FEED.records(frame(OFFLINE_LINES, [line]))
    assert to_sorted_tuples(records_df.select(*OFFLINE_FEED.fields, "well_formed")) == [
        ("S1", "T1", " C1", 'P,"1"', -2, 12.5, date(2025, 2, 3), True)
    ]


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes a file to the drop folder with a given modification time."""

    def write_file(name, content, modified_at="2025-02-04"):
        path = tmp_path / "drop" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        os.utime(path, (at(modified_at).timestamp(),) * 2)

    return write_file


@pytest.fixture
def files(warehouse, tmp_path):
    return DropFolder(warehouse, str(tmp_path / "drop"))


def test_file_ids_are_stable_as_new_files_arrive(files, drop):
    indented_json = json.dumps([make_json_order("A")], indent=4)
    drop("online_sales_a.json", "[]", "2025-02-05")
    drop("week 5/online_sales_b.json", indented_json)
    drop("notes.txt", "not a delivery")
    initial_rows = [(1, at("2025-02-04"), indented_json), (2, at("2025-02-05"), "[]")]
    assert to_sorted_tuples(files.read(ONLINE_FILES)) == initial_rows

    drop("online_sales_a.json", "[1]", "2025-02-06")
    drop("online_sales_c.json", b'["\xff"]', "2025-02-01")
    updated_rows = [
        initial_rows[0],
        (3, at("2025-02-01"), None),
        (4, at("2025-02-06"), "[1]"),
    ]
    assert to_sorted_tuples(files.read(ONLINE_FILES)) == updated_rows


def test_csv_split_across_partitions_preserves_header_and_line_numbers(
    spark, files, drop
):
    lines = [make_csv_line(f"T{line_no}") for line_no in range(2, 500)]
    drop("offline_sales_1.csv", "\ufeff" + "\r\n".join([CSV_HEADER, *lines]))
    drop("offline_sales_2.csv", "a,b\n\n1,2\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        lines_df = files.read(OFFLINE_LINES).select(
            "line_id", "header_text", "line_text"
        )
    assert to_sorted_tuples(lines_df) == [
        *(
            (LINE_IDS_PER_FILE + line_no, CSV_HEADER, line)
            for line_no, line in enumerate(lines, 2)
        ),
        (2 * LINE_IDS_PER_FILE + 2, "a,b", ""),
        (2 * LINE_IDS_PER_FILE + 3, "a,b", "1,2"),
    ]


def test_customer_file_is_read_as_single_snapshot(files, drop):
    header = "name,customer_id,email,registration_date"
    drop(
        "customers.csv",
        f'{header}\n"Lee, Ada",C1,ada@shop.test,2022-05-06 07:08:09\ncut,off\n',
    )
    assert to_sorted_tuples(files.read(CUSTOMER_SNAPSHOTS).drop("row_id")) == [
        (at("2025-02-04"), None, None, None, None),
        (at("2025-02-04"), "C1", "Lee, Ada", "ada@shop.test", "2022-05-06 07:08:09"),
    ]
    assert files.read(ONLINE_FILES).isEmpty() and files.read(OFFLINE_LINES).isEmpty()
