"""Tests for reading payloads, CSV files and landed responses. Malformed inputs are synthetic."""

from __future__ import annotations

import bz2
import gzip
import json
import os
import zlib
from datetime import date

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sensorloom.schemas import LEGACY_MESSAGES
from sensorloom.sinks.table_set import write_table
from sensorloom.sources.history import parse_history_records, parse_pages, sensor_list
from sensorloom.sources.legacy import read_legacy, read_sheets
from sensorloom.sources.webhook import parse_posts, sensor_messages
from tests.support.awkward import NAMES
from tests.support.compare import rows_of
from tests.support.rows import (
    at,
    guid,
    legacy_row,
    make_list_page,
    make_message,
    make_page,
    make_post,
    make_record,
    table,
)


def write_input_file(folder, name, content):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(content)
    return path


def test_is_json_requires_single_complete_object(spark):
    expected_by_payload = {
        "{}": True,
        " {'a': 'b'}\n": True,
        '{"sensorMessages": "text"}': True,
        **dict.fromkeys(
            [None, "", "null", "5", "[{}]", "{", "{} x", "{}{}", "{}}", '{"a": NaN}'],
            False,
        ),
        **dict.fromkeys(
            ['{"a": tru}', '{"a": {"b": 1}', '{"a": 1,}', '{}, "a": 1'], False
        ),
        **dict.fromkeys(
            ['{}],"x":[1', '{}],"closed":true} junk', '{}],"documents":[{},{}'], False
        ),
        **dict.fromkeys(["{},{}", "{}]}", '{"a":[1'], False),
    }
    posts_df = table(
        spark,
        "webhook_posts",
        [{"payload": payload} for payload in expected_by_payload],
    )
    assert (
        dict(rows_of(parse_posts(posts_df), "payload", "is_json"))
        == expected_by_payload
    )


def test_explode_preserves_positions_of_non_object_elements(spark):
    posts_df = table(
        spark,
        "webhook_posts",
        [make_post(1, [5, make_message(1), None, "text", make_message(2)])],
    )
    actual = rows_of(
        sensor_messages(parse_posts(posts_df)), "message_pos", "data_message_guid"
    )
    assert actual == list(enumerate([None, guid(1), None, None, guid(2)]))


def test_string_in_numeric_field_nulls_only_that_field(spark):
    pages_df = table(
        spark,
        "history_pages",
        [make_page(1, [make_record(1, Battery="90", Voltage="NaN", Data="")])],
    )
    actual = rows_of(
        parse_history_records(pages_df), "battery", "voltage", "raw_data", "gateway_id"
    )
    assert actual == [(None, None, "", 50)]


def test_parse_pages_reports_failure_reason(spark):
    pages = [
        make_page(1, []),
        make_page(2, [], http_status=500),
        make_page(3, [], payload="{"),
        make_page(4, "denied"),
    ]
    parsed_df = parse_pages(table(spark, "history_pages", pages))
    assert dict(rows_of(parsed_df, "page_id", "problem")) == {
        1: None,
        2: "request_failed",
        3: "not_json",
        4: "no_result_array",
    }


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@example(texts=NAMES)
@given(
    texts=st.lists(
        st.none() | st.text(" ,\"'\\\r\n\t#\0aé🙂\ufeff"), min_size=200, max_size=200
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, tmp_path_factory, texts):
    entries = [
        {"ip_address": text, "ip_id": str(n), "ip_description": text}
        for n, text in enumerate(texts)
    ]
    df = table(spark, "ip_allowlist", entries)
    table_set = write_table(df, str(tmp_path_factory.mktemp("csv")), "rows", "csv")
    assert rows_of(table_set.read("rows")) == rows_of(df)


def test_read_legacy_returns_same_rows_for_all_formats(spark, target):
    input_rows = [
        legacy_row(n, sensor_name=name, message_date=at(96.5, microseconds=n))
        for n, name in enumerate(NAMES)
    ]
    df = table(spark, "legacy_messages", [*input_rows, {"row_id": 99}])
    df.createOrReplaceTempView("flat_table")
    assert rows_of(read_legacy(spark, "flat_table", "table")) == rows_of(df)
    for file_format in ("parquet", "csv"):
        reordered_df = df.select(*reversed(df.columns))
        [path] = write_table(reordered_df, target, file_format, file_format).paths(
            file_format
        )
        assert rows_of(read_legacy(spark, path, file_format)) == rows_of(df)


def test_older_schema_gets_default_network_id_and_pending_change(spark, tmp_path):
    path = write_input_file(tmp_path, "early.csv", "row_id,sensor_name\n1,Hall\n")
    df = read_legacy(spark, str(path), "csv")
    assert df.columns == LEGACY_MESSAGES.names
    assert rows_of(df, "network_id", "pending_change", "voltage") == [
        (4100, "False", None)
    ]


def test_sheets_are_unioned_by_column_name(spark, tmp_path):
    write_input_file(
        tmp_path,
        "a.csv",
        "\ufeff,state,raw_data,message_date\n0,2,007,2021-09-01 01:00:00\n",
    )
    write_input_file(
        tmp_path, "b.csv", 'raw_data,note,Unnamed: 0,message_date\r\n"",x,0,never\r\n'
    )
    write_input_file(tmp_path, "empty.csv", "")
    df = read_sheets(spark, str(tmp_path))
    assert rows_of(df, "row_id", "sensor_state", "raw_data", "message_date") == [
        (0, 2, "007", at(1)),
        (0, None, "", None),
    ]
    assert df.select("source_file").distinct().count() == 2


def test_invalid_legacy_sources_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no workbook"):
        read_sheets(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="source format"):
        read_legacy(spark, str(tmp_path), "xlsx")
    with pytest.raises(ValueError, match="no row_id"):
        read_legacy(
            spark,
            str(write_input_file(tmp_path, "bare.csv", "sensor_name\nHall\n")),
            "csv",
        )
