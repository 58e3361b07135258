"""Tests for repairing and splitting packed (delimited) string columns."""

from __future__ import annotations

import pytest

from sensorloom.operators import packed
from sensorloom.operators.frames import filter_by_network
from sensorloom.settings import (
    PACKED_COLUMNS,
    PARTICLE_LABELS,
    MessageSettings,
    RepairOrder,
)
from sensorloom.sources.webhook import parse_posts, sensor_messages
from tests.support.compare import rows_of
from tests.support.rows import legacy_row, make_message, make_post, table


def make_single_message_df(spark, **overrides):
    return table(spark, "legacy_messages", [legacy_row(1, **overrides)])


def test_split_pads_shorter_lists_and_treats_null_as_empty_string(spark):
    ragged_df = make_single_message_df(
        spark,
        raw_data="1%2c2%7c3",
        data_value="a|b",
        data_type="x",
        plot_values="",
        plot_labels=None,
    )
    assert rows_of(
        packed.split_rows(ragged_df), "measurand_pos", *PACKED_COLUMNS.values()
    ) == [
        (0, "1", "a", "x", "", ""),
        (1, "2", "b", "", "", ""),
        (2, "3", "", "", "", ""),
    ]


@pytest.mark.parametrize(
    ("text", "delimiters", "expected"),
    [
        ("5|", ["%2c", "|"], ["5", ""]),
        ("1%2C2", ["%2c", "|"], ["1%2C2"]),
        (" a .b*", [".", "*"], [" a ", "b", ""]),
        ("a::b:c", [":", "::"], ["a", "b", "c"]),
        ("a\\Eb--c", ["\\E", "--"], ["a", "b", "c"]),
    ],
)
def test_split_columns_and_literal_delimiters_are_configurable(
    spark, text, delimiters, expected
):
    split_df = packed.split_rows(
        make_single_message_df(spark, raw_data=text), {"raw_data": "piece"}, delimiters
    )
    assert rows_of(split_df, "measurand_pos", "piece") == list(enumerate(expected))


def test_split_rejects_empty_delimiter():
    with pytest.raises(ValueError, match="delimiter"):
        packed.split_packed("raw_data", [""])


def test_post_explodes_to_one_row_per_message_and_measurand(spark):
    packed_fields = {
        "rawData": "47.5%2c15.5%2c4.5%2c36.5",
        "plotLabels": "Humidity|Celsius|DewPoint|Grams",
    }
    posts_df = table(
        spark,
        "webhook_posts",
        [make_post(1, [make_message(n, **packed_fields) for n in range(22)])],
    )
    assert packed.split_rows(sensor_messages(parse_posts(posts_df))).count() == 88


@pytest.mark.parametrize(
    ("name", "raw_data", "prefixes", "expected"),
    [
        ("co2 lab", "12.3%7c0", ["CO2"], "12.3"),
        ("lab CO2", "12.3%7c0", ["CO2"], "12.3%7c0"),
        ("CO2", "abc", ["CO2"], ""),
        ("CO2", "a🙂🙂🙂🙂", ["CO2"], "a"),
        ("CO2", None, ["CO2"], None),
        (None, "12.3%7c0", ["CO2"], "12.3%7c0"),
        ("CO2", "12.3%7c0", ["C.2"], "12.3%7c0"),
        ("CO2", "12.3%7c0", [], "12.3%7c0"),
    ],
)
def test_strips_trailing_value_when_sensor_name_matches_prefix(
    spark, name, raw_data, prefixes, expected
):
    message_df = make_single_message_df(spark, sensor_name=name, raw_data=raw_data)
    assert (
        packed.strip_trailing_value(message_df, prefixes).first().raw_data == expected
    )


@pytest.mark.parametrize(
    ("raw_data", "expected", "malformed"),
    [
        ("7%7c9%7c4", "0%7c4%7c7%7c9", False),
        ("7%7c%7c4%7c0", "0%7c4%7c7%7c", False),
        ("7%7c9%7C4", "7%7c9%7C4", True),
        (None, None, True),
    ],
)
def test_air_quality_messages_are_repaired_or_flagged_as_malformed(
    spark, raw_data, expected, malformed
):
    message_df = make_single_message_df(
        spark,
        raw_data=raw_data,
        data_value="x|y|z",
        data_type="|".join(["Micrograms"] * 3),
        plot_labels=PARTICLE_LABELS[0],
    )
    repaired = packed.repair_air_quality(message_df).first()
    assert (repaired.raw_data, repaired.aq_malformed) == (expected, malformed)
    assert repaired.data_value == "0|x|y|z"
    assert repaired.data_type.split("|") == ["Micrograms"] * 4


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (RepairOrder.STRIP_FIRST, "0%7c4%7c7%7c9"),
        (RepairOrder.AIR_QUALITY_FIRST, "0%7c4%7c7"),
        (RepairOrder.NONE, "7%7c9%7c4%7c0"),
    ],
)
def test_repairs_are_applied_in_configured_order(spark, order, expected):
    message_df = make_single_message_df(
        spark,
        sensor_name="Air Quality",
        raw_data="7%7c9%7c4%7c0",
        plot_labels=PARTICLE_LABELS[0],
    )
    assert (
        packed.repair_messages(message_df, MessageSettings(repair_order=order))
        .first()
        .raw_data
        == expected
    )


def test_network_filter_matches_numeric_or_exact_string_ids(spark):
    numeric_ids_df = spark.sql("VALUES (41), (4), (NULL) AS ids(network_id)")
    string_ids_df = spark.sql(
        "VALUES ('41'), ('041'), ('n/a'), (NULL) AS ids(network_id)"
    )
    assert rows_of(filter_by_network(numeric_ids_df, 41)) == [(41,)]
    assert rows_of(filter_by_network(string_ids_df, 41)) == [("41",)]
    assert filter_by_network(string_ids_df, None).count() == 4
