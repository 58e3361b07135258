"""Tests for export job outputs, read back as downstream consumers would read them."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from sensorloom.plans.analytics.quantities import QUANTITIES, write_quantity_tables
from sensorloom.plans.history.export import export_history
from sensorloom.plans.history.merge import merge_history
from sensorloom.plans.history.pivot import pivot_history
from sensorloom.plans.history.reconcile import write_message_log
from sensorloom.plans.legacy.export import export_per_sensor, pivot_as_text
from sensorloom.plans.store import flat
from sensorloom.plans.weather.wide import join_series_files, write_hourly_wide
from sensorloom.plans.webhook.archive import archive_posts, flatten_posts
from sensorloom.settings import DayRange
from sensorloom.sinks.table_set import TableSet
from sensorloom.sinks.wide_tables import WIDE_TABLES, build_wide_table_lines
from sensorloom.sources.legacy import read_legacy
from sensorloom.sources.tables import read_tables
from tests.support import rows
from tests.support.compare import collect_tables, rows_of
from tests.support.rows import (
    at,
    legacy_row,
    make_message,
    make_page,
    make_poll,
    make_post,
    make_record,
    table,
)

FIRST_DAY = DayRange(at(0).date(), at(24).date())


def read_csv_rows(output, table_name, subdir="."):
    """Read the CSV rows of a table, or of one of its subdirectories, in part-file order."""
    records = []
    for root in output.paths(table_name):
        for path in sorted((Path(root) / subdir).rglob("part-*")):
            with path.open(newline="", encoding="utf-8") as csv_file:
                records += csv.DictReader(csv_file)
    return records


@pytest.fixture
def posts(spark):
    invalid_post = make_post(3, []) | {"payload": None}
    return table(
        spark,
        "webhook_posts",
        [
            make_post(1, [make_message(1), make_message(2)]),
            make_post(2, []),
            invalid_post,
        ],
    )


@pytest.mark.parametrize("job", [archive_posts, flatten_posts])
def test_reprocessing_posts_is_idempotent(posts, tmp_path, job):
    job(posts.where("post_id <> 2"), str(tmp_path / "twice"))
    assert collect_tables(job(posts, str(tmp_path / "twice"))) == collect_tables(
        job(posts, str(tmp_path / "once"))
    )


def test_archive_keeps_all_payloads_and_one_gateway_row_per_valid_post(posts, target):
    archive = archive_posts(posts, target)
    assert rows_of(archive.read("payloads")) == rows_of(posts)
    assert sorted(
        row["announced_count"] for row in read_csv_rows(archive, "gateway_messages")
    ) == [
        "0",
        "2",
    ]


def test_history_export_resumes_and_reports_bad_pages(spark, target):
    pages = [
        make_page(1, [make_record(1)]),
        make_page(2, [make_record(2)], http_status=429),
        make_page(3, [make_record(3), make_record(3)], pull_no=2),
        make_page(4, [make_record(4)], request_day=FIRST_DAY.end),
    ]
    export_history(table(spark, "history_pages", pages[:2]), target, FIRST_DAY)
    output = export_history(table(spark, "history_pages", pages), target, FIRST_DAY)
    assert [
        row["page_id"] for row in read_csv_rows(output, "records", "pull_no=1")
    ] == ["1"]
    assert [
        row["page_id"] for row in read_csv_rows(output, "records", "pull_no=2")
    ] == ["3", "3"]
    assert rows_of(output.read("bad_pages"), "page_id", "problem") == [
        (2, "request_failed")
    ]


def test_merged_history_is_sorted_by_date_with_nulls_last(spark, awkward_dir, target):
    output = merge_history(
        *read_tables(spark, awkward_dir, "history_pages", "device_lists"), target
    )
    dates = [row["message_date"] for row in read_csv_rows(output, "messages")]
    assert dates == sorted(dates, key=lambda date: (not date, date))
    assert dates[0] and not dates[-1]
    assert set(rows_of(output.read("records_without_guid"), "data_message_guid")) == {
        (None,)
    }


def test_readings_export_sorts_newest_first_and_registers_view(
    spark, sample_dir, target
):
    tables = read_tables(
        spark, sample_dir, "readings", "sensors", "data_types", "plot_labels"
    )
    output = flat.export_readings(flat.denormalise_readings(*tables), target)
    dates = [row["message_date"] for row in read_csv_rows(output, "readings")]
    assert dates == sorted(dates, reverse=True)
    assert rows_of(spark.table(flat.FLAT_VIEW)) == rows_of(output.read("readings"))


def test_sensor_export_partitions_by_sensor_and_overwrites_previous_export(
    spark, target
):
    messages = [
        legacy_row(sensor_id, vendor_sensor_id=sensor_id) for sensor_id in (1, 2, 3)
    ]
    export_per_sensor(table(spark, "legacy_messages", messages[:2]), target)
    output = export_per_sensor(table(spark, "legacy_messages", messages[1:]), target)
    for sensor_id, expected in ((1, []), (2, ["2", "2"]), (3, ["3", "3"])):
        actual = read_csv_rows(output, "sensor_rows", f"vendor_sensor_id={sensor_id}")
        assert [row["row_id"] for row in actual] == expected
    assert spark.read.csv(f"{target}/sensor_rows", header=True).count() == 4
    assert output.unused_paths() == [f"{target}/_replaced/sensor_rows"]


def test_exports_apply_no_date_filter_by_default(spark, target):
    recent_time = at(days=1500)
    pages_df = table(
        spark,
        "history_pages",
        [make_page(1, [make_record(1)], request_day=recent_time.date())],
    )
    merged = merge_history(
        pages_df, table(spark, "device_lists", rows.device_lists()), f"{target}/a"
    )
    polls_df = table(spark, "weather_polls", [make_poll("solar", recent_time, 1.0)])
    assert rows_of(
        write_hourly_wide(polls_df, f"{target}/b").read("hourly"), "solar"
    ) == [(1.0,)]
    assert merged.read("messages").count() == 1

    exported = export_per_sensor(
        read_legacy(spark, f"{target}/a/messages", "csv"), f"{target}/c"
    )
    assert rows_of(exported.read("sensor_rows"), "plot_value") == [
        ("20.25",),
        ("45.5",),
    ]


def test_wide_tables_contain_only_columns_for_their_sensor(spark, target):
    def make_single_value_row(row_id, label, text, **overrides):
        packed_fields = dict.fromkeys(["raw_data", "data_value", "plot_values"], text)
        return legacy_row(
            row_id, data_type="T", plot_labels=label, **packed_fields, **overrides
        )

    def make_expected_row(hour, sensor_name, **text_by_label):
        cells = {
            f"{prefix}_text / T / {label} / {sensor_name}": text
            for label, text in text_by_label.items()
            for prefix in ("raw", "value", "plot")
        }
        return {"message_date": f"{at(hour)}.000000", **cells}

    special_chars_name = ' a "b",\nc '
    messages = [
        make_single_value_row(1, "Lux", "1.5", message_date=at(1)),
        make_single_value_row(2, "Lux", "2,5", message_date=at(1)),
        make_single_value_row(3, "CO2", " 9", message_date=at(0)),
        make_single_value_row(
            4,
            "PM1",
            "4",
            message_date=at(0),
            vendor_sensor_id=8,
            sensor_name=special_chars_name,
        ),
    ]
    output = pivot_as_text(table(spark, "legacy_messages", messages), target)
    assert read_csv_rows(output, "wide_tables", "vendor_sensor_id=7") == [
        make_expected_row(0, "Hall", CO2=" 9", Lux=""),
        make_expected_row(1, "Hall", CO2="", Lux="1.52,5"),
    ]
    assert read_csv_rows(output, "wide_tables", "vendor_sensor_id=8") == [
        make_expected_row(0, special_chars_name, PM1="4")
    ]


def test_large_wide_table_is_split_into_self_contained_parts(spark, target, tmp_path):
    unsplit_output = pivot_as_text(
        table(spark, "legacy_messages", map(legacy_row, range(60))), target
    )
    value_columns = ["raw_text", "value_text", "plot_text"]
    split_output = TableSet(spark, str(tmp_path / "divided"), {"wide": WIDE_TABLES})
    split_output.commit(
        replace={
            "wide": build_wide_table_lines(
                unsplit_output.read("cells"), value_columns, cells_per_part=30
            )
        }
    )

    parts = [
        read_csv_rows(split_output, "wide", f"vendor_sensor_id=7/part={part}")
        for part in range(4)
    ]
    assert all(0 < len(part) < 30 for part in parts)
    assert [row for part in parts for row in part] == read_csv_rows(
        unsplit_output, "wide_tables"
    )


def test_history_pivot_aggregate_is_configurable(spark, target):
    same_time_record = make_record(
        2, MessageDate=make_record(1)["MessageDate"], PlotValues="46.5|Error"
    )
    pages_df = table(
        spark, "history_pages", [make_page(1, [make_record(1), same_time_record])]
    )
    device_lists_df = table(spark, "device_lists", rows.device_lists())
    output = pivot_history(pages_df, device_lists_df, target, "mean")

    [row] = read_csv_rows(output, "wide_tables", "vendor_sensor_id=7")
    assert row["plot_mean / Percentage / Humidity / Hall"] == "46.0"
    assert row["plot_mean / TemperatureData / Celsius / Hall"] == "20.25"
    assert len(read_csv_rows(output, "sensor_rows", "vendor_sensor_id=7")) == 4
    with pytest.raises(ValueError, match="aggregate must be"):
        pivot_history(pages_df, device_lists_df, target, "mode")


def test_message_log_partitions_by_day_and_quarantines_invalid_rows(
    spark, posts, target
):
    legacy_df = table(spark, "legacy_messages", [legacy_row(1, message_date=None)])
    pages_df = table(
        spark,
        "history_pages",
        [make_page(1, [make_record(1500), make_record(3, DataMessageGUID="x")])],
    )
    output = write_message_log(legacy_df, posts, pages_df, target)
    partitions = [Path(path).name for path in output.paths("messages")]
    assert partitions == ["message_day=2021-09-01", "message_day=2021-09-02"]
    quarantined_rows = rows_of(output.read("quarantined_rows"), "origin", "reason")
    assert quarantined_rows == [("history", "bad_guid"), ("legacy", "bad_date")]


def test_wide_weather_resamples_each_metric_time_range_at_configured_interval(
    spark, target
):
    polls = [
        make_poll("solar", at(0.1), 1.0),
        make_poll("solar", at(1.1), None),
        make_poll("rainfall", at(5.0), 1.0),
        make_poll("rainfall", at(5.2), 2.0),
        make_poll("rainfall", at(24), 9.0),
        make_poll("rainfall", at(6), 9.0, poll_time_stamp="n/a"),
    ]
    output = write_hourly_wide(
        table(spark, "weather_polls", polls), target, FIRST_DAY, 30
    )
    assert rows_of(
        output.read("hourly"), "hour_start", "solar", "rainfall", "temperature"
    ) == [
        (at(0), 1.0, None, None),
        (at(0.5), None, None, None),
        (at(1), None, None, None),
        (at(5), None, 1.5, None),
    ]
    assert rows_of(output.read("polls_with_invalid_stamp"), "poll_time_stamp") == [
        ("n/a",)
    ]


def test_series_files_join_on_exact_timestamps(spark, tmp_path, target):
    series = {"solar": [(0, 1.5), (0, 2.5)], "rainfall": [(0, 3.0), (1, "")]}
    for metric, polls in series.items():
        lines = "".join(f"A,{at(seconds=second)},{value}\n" for second, value in polls)
        (tmp_path / metric).write_text(f"station,time,value\n{lines}")
    output = join_series_files(
        spark, {metric: str(tmp_path / metric) for metric in series}, target
    )
    assert rows_of(output.read("joined")) == [
        ("A", at(0), 1.5, 3.0),
        ("A", at(0), 2.5, 3.0),
        ("A", at(seconds=1), None, None),
    ]


def test_series_join_resolves_columns_by_header_and_quarantines_invalid_timestamps(
    spark, tmp_path, target
):
    contents = {
        "solar": f"Datetime,Solar\n{at(0)},1\n" + "never,1\n" * 10,
        "rainfall": f"Rain,Datetime\n2,{at(0).isoformat()}\n" + "2,\n" * 10,
        "pressure": f"Datetime,value\n{at(1)},3\n" + "12,3\n" * 10,
    }
    for metric, content in contents.items():
        (tmp_path / metric).write_text(content)
    output = join_series_files(
        spark, {name: str(tmp_path / name) for name in contents}, target
    )
    expected = [(None, at(0), 1.0, 2.0, None), (None, at(1), None, None, 3.0)]
    assert rows_of(output.read("joined")) == expected
    assert output.read("quarantined_lines").count() == 30


def test_quantity_tables_contain_only_matching_messages(spark, target):
    series_keys = [("a", "Humidity"), ("a", "Celsius"), ("b", "Celsius"), ("c", "Lux")]
    readings_df = table(
        spark, "readings", [rows.make_reading(*key, at(0), 1) for key in series_keys]
    )
    labels_df = table(spark, "plot_labels", rows.labels("Humidity", "Celsius", "Lux"))
    output = write_quantity_tables(readings_df, labels_df, target)
    sensors_by_quantity = {
        name: "".join(s for (s,) in rows_of(output.read(name), "sensor_id"))
        for name in QUANTITIES
    }
    assert sensors_by_quantity == dict.fromkeys(QUANTITIES, "") | {
        "humidity": "a",
        "temperature": "ab",
        "light": "c",
    }
