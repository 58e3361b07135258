"""Tests for importing vendor-format files and payloads. Malformed inputs are synthetic."""

from __future__ import annotations

from pathlib import Path

from sensorloom.plans.legacy.migrate import migrate
from sensorloom.plans.legacy.vendor_csv import import_vendor_files
from sensorloom.plans.weather import csv_import
from sensorloom.plans.webhook.fields import PROFILE_TABLE_NAME, write_payload_profiles
from sensorloom.sources.legacy import read_legacy
from tests.support.compare import rows_of
from tests.support.rows import at, make_df, guid


def write_input_files(input_dir, contents):
    for name, content in contents.items():
        (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (input_dir / name).write_text(content)
    return str(input_dir)


def test_each_vendor_file_is_parsed_with_its_own_header(spark, tmp_path, target):
    input_dir = write_input_files(
        tmp_path / "vendor",
        {
            "a [1].csv": "sensorID,sensorName,rawData,pendingChange,state\n-7,Hall,1,,+2\n8,,1,,\n",
            "b%20.csv": (
                "battery,note,rawData,sensorName,networkID,applicationID,sensorID,messageDate,"
                f'dataMessageGUID\n90,x,""," A ",4100,201,-9,{at(0)},{guid(1)}\n'
            ),
        },
    )
    output = import_vendor_files(spark, {"upload": input_dir}, target)
    columns = (
        "sensor_name",
        "raw_data",
        "sensor_state",
        "battery_level",
        "pending_change",
    )
    assert rows_of(output.read("messages"), *columns) == [
        (" A ", "", None, 90, "False"),
        ("Hall", "1", None, None, None),
    ]
    assert rows_of(output.read("quarantined_rows"), "reason") == [("null_name",)]
    assert [path.name for path in Path(target).glob("sheets/*/sheet=*")] == ["sheet=9"]

    store = migrate(read_legacy(spark, f"{target}/messages"), str(tmp_path / "store"))
    assert rows_of(store.read("readings"), "vendor_sensor_id") == [(-9,)]


def test_weather_rows_are_loaded_or_quarantined_exactly_once(spark, tmp_path, target):
    timestamp = at(0).isoformat()
    input_files = {
        "device_guid=007/metric=solar/1.csv": f"Datetime,kW\n{timestamp},1\n{timestamp},\n,\n {timestamp},5\n",
        "device_guid=007/metric=rainfall/1.csv": f"mm,Datetime\n2,{timestamp}\nNaN,{timestamp}\n3,Datetime\n",
    }
    for name, content in input_files.items():
        input_dir = write_input_files(tmp_path / "series", {name: content})
        output = csv_import.import_series_files(spark, input_dir, target)
    assert rows_of(csv_import.summarise_import(output)) == [
        ("007", "rainfall", 2, 1, 1, at(0), at(0), 1, 2.0),
        ("007", "solar", 2, 2, 1, at(0), at(0), 1, 1.0),
    ]
    quarantined_rows = rows_of(
        output.read(csv_import.QUARANTINE), "source_file", "rec_id"
    )
    assert quarantined_rows[0] == ("device_guid=007/metric=rainfall/1.csv", 3)


def test_unknown_fields_are_profiled_and_flattened(spark, target):
    payloads = [
        """{'a': 1, "a": {"b c": ""}, "r": [{"v": "1", "V": 1e999}, [{"v": null}], 5], "e": []}""",
        '{"r": [{"v": "2", "n": [true, false]}]}',
        '{"a": 1} junk',
        "[{}]",
        None,
    ]
    output = write_payload_profiles(
        {"posts": make_df(spark, "id payload", enumerate(payloads))}, target
    )
    assert rows_of(output.read(PROFILE_TABLE_NAME).drop("source_table")) == [
        ("a", "object", 1, 0, 1, 0, 0),
        ("a.b c", "string", 1, 1, 1, 0, 0),
        ("e", "array", 1, 1, 1, 0, 0),
        ("r", "array", 2, 0, 2, 0, 1),
        ("r.V", "number", 1, 0, 1, 0, 0),
        ("r.n", "array", 1, 0, 1, 1, 1),
        ("r.v", "null", 1, 0, 1, 0, 0),
        ("r.v", "string", 2, 0, 2, 0, 1),
    ]
    records_df = output.read("posts_records")
    assert records_df.columns[2:] == ["a.b c", "r", "r.n", "r.v", "other_fields"]
    [record] = records_df.where("payload_id = 1").collect()
    assert record == (1, 0, None, None, '["true","false"]', "2", {})
