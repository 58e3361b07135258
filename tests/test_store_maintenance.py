"""Tests for deletes, merges, integrity checks and resets, verified on the resulting tables."""

from __future__ import annotations

import pytest

from sensorloom.plans.store import cascade, deploy, duplicates, twins, vendor_ids
from sensorloom.plans.store.integrity import StoreIntegrityError, check_integrity
from sensorloom.sinks.star import STAR_TABLES, STATUS_TABLES, StarStore
from sensorloom.sources.tables import read_stored_tables
from tests.support import rows
from tests.support.compare import collect_tables, rows_of
from tests.support.rows import at, make_reading


@pytest.fixture
def data_dir(tmp_path):
    readings = [
        make_reading("a", "Lux", at(0), 1, reading_id="r1", raw_data=None),
        make_reading("a", "Lux", at(0), 1, reading_id="r2", raw_data=None),
        make_reading("a", "Lux", at(0), 1, reading_id="r3", raw_data=""),
        make_reading("b", "LUX", at(1), 2, reading_id="r4"),
        make_reading("nobody", "Lux", at(2), 3, reading_id="r5"),
    ]
    return rows.write_tables(
        tmp_path,
        sensors=[
            rows.make_sensor("a", "Hall"),
            rows.make_sensor("b", " hall", network_id=9),
        ],
        data_types=[{"data_type_id": "type-1", "data_type": "LuxData"}],
        plot_labels=rows.labels("Lux", "LUX"),
        readings=readings,
        reading_status=[
            *map(rows.status, readings),
            rows.status(readings[1], data_message_guid="x"),
        ],
    )


@pytest.fixture
def store(spark, data_dir, target):
    store = StarStore(spark, target)
    store.start_from(data_dir)
    return store


def reading_ids(store, table_name):
    return " ".join(value for (value,) in rows_of(store.read(table_name), "reading_id"))


def test_deduplication_cascades_to_status_and_is_idempotent(spark, store, data_dir):
    initial_version = store.snapshot.version
    for _ in range(2):
        duplicates.delete_duplicates(store)
        assert store.snapshot.version == initial_version + 1
    assert reading_ids(store, "readings") == "r1 r3 r4 r5"
    assert {reading_ids(store, name) for name in STATUS_TABLES} == {"r1 r2 r3 r4 r5"}
    assert read_stored_tables(spark, data_dir)["readings"].count() == 5


def test_repeated_start_from_preserves_later_changes(store, data_dir):
    store.empty("signal_status")
    store.start_from(data_dir)
    assert reading_ids(store, "signal_status") == ""


def test_delete_cascades_in_one_commit_and_leaves_other_tables_unchanged(store):
    initial_snapshot = store.snapshot
    cascade.delete_parents(store, network_ids=[4100], data_types=["absent"])
    assert store.snapshot.version == initial_snapshot.version + 1
    assert rows_of(store.read("networks"), "network_id") == [(9,)]
    assert rows_of(store.read("sensors"), "sensor_id") == [("b",)]
    assert reading_ids(store, "readings") == "r4 r5"
    assert {reading_ids(store, name) for name in STATUS_TABLES} == {"r2 r4 r5"}
    assert store.paths("data_types", initial_snapshot) == []


def test_delete_without_keys_raises(store):
    with pytest.raises(ValueError, match="name rows to delete"):
        cascade.delete_parents(store)


def test_remapping_to_existing_id_merges_rows(store):
    cascade.remap_ids(store, "networks", {9: 4100})
    assert rows_of(store.read("networks"), "network_id") == [(4100,)]
    assert rows_of(store.read("sensors"), "network_id") == [(4100,), (4100,)]


def test_remapping_sensor_id_cascades_to_readings(store):
    cascade.remap_ids(store, "sensors", {"a": "z"})
    assert rows_of(store.read("sensors"), "sensor_id", "sensor_name")[1:] == [
        ("z", "Hall")
    ]
    counts_df = store.read("readings").groupBy("sensor_id").count()
    assert rows_of(counts_df) == [("b", 1), ("nobody", 1), ("z", 3)]


def test_start_from_rejects_store_populated_from_another_source(store, sample_dir):
    with pytest.raises(ValueError, match="no copy of"):
        store.start_from(sample_dir)


def test_vendor_ids_are_recovered_by_guid_or_latest_name_match(spark, store, target):
    legacy_rows = [
        rows.legacy_row(
            1, vendor_sensor_id=5, data_message_guid=f"A {at(0)}", sensor_name=None
        ),
        rows.legacy_row(2, vendor_sensor_id=6, message_date=at(-900)),
        rows.legacy_row(3, vendor_sensor_id=8, message_date=at(-5)),
        rows.legacy_row(4, vendor_sensor_id=1, message_date=at(1, seconds=1)),
    ]
    tied_post = rows.make_post(
        1, [rows.make_message(1, sensorName="HALL ", messageDate=str(at(-5)))]
    )
    posts_df = rows.table(spark, "webhook_posts", [tied_post])
    sources = rows.table(spark, "legacy_messages", legacy_rows), posts_df
    recovery_store = vendor_ids.open_for_recovery(spark, target)
    for _ in range(2):
        vendor_ids.recover_vendor_ids(recovery_store, *sources)
        assert recovery_store.snapshot.version == store.snapshot.version + 1
    assert rows_of(vendor_ids.get_vendor_ids(recovery_store))[2:] == [
        ("r3", "a", 5, "guid"),
        ("r4", "b", 7, "name"),
        ("r5", "nobody", None, "none"),
    ]


def test_dimension_deduplication_keeps_lowest_id_and_is_idempotent(store):
    initial_version = store.snapshot.version
    for _ in range(2):
        twins.merge_duplicate_dimension_rows(store)
        assert store.snapshot.version == initial_version + 1
    assert rows_of(store.read("sensors"), "sensor_id") == [("a",)]
    assert rows_of(store.read("plot_labels")) == [("label-LUX", "LUX")]
    counts_df = store.read("readings").groupBy("sensor_id", "plot_label_id").count()
    assert rows_of(counts_df) == [("a", "label-LUX", 4), ("nobody", "label-LUX", 1)]


def test_integrity_error_names_columns_with_duplicate_or_null_keys(spark, data_dir):
    tables = read_stored_tables(spark, data_dir)
    tables["sensors"] = rows.table(
        spark, "sensors", [rows.make_sensor("a", "A", network_id=None)] * 2
    )
    with pytest.raises(StoreIntegrityError) as exc_info:
        check_integrity(tables)
    assert str(exc_info.value) == (
        "repeated values of sensors.sensor_id: 1; rows with a null sensors.network_id: 2"
    )


def test_integrity_check_reports_sensors_with_unknown_network(store):
    store.empty("networks")
    violations_df = check_integrity(
        {name: store.read(name) for name in store.star_tables}
    )
    assert rows_of(violations_df.where("violation = 'unknown_network'"), "row_key") == [
        ("a",),
        ("b",),
    ]


def test_deployment_quarantines_orphans_and_each_phase_is_idempotent(
    spark, data_dir, target
):
    store = StarStore(spark, target, deploy.ORPHAN_TABLES)
    source_tables = read_stored_tables(spark, data_dir)
    with pytest.raises(ValueError, match="create the tables"):
        deploy.load_tables(store, source_tables)

    deploy.create_tables(store)
    deploy.load_tables(store, source_tables)
    loaded_tables = collect_tables(store)
    assert rows_of(store.read("orphaned_readings"), "reading_id", "reason") == [
        ("r5", "not_in_sensors")
    ]
    assert reading_ids(store, "orphaned_status") == "r2 r5"

    deploy.load_tables(store, source_tables)
    deploy.create_tables(store)
    assert collect_tables(store) == loaded_tables

    for reset, expected_count in ((deploy.empty_tables, 0), (deploy.drop_tables, None)):
        reset(store)
        reset(store)
        assert dict(rows_of(deploy.count_table_rows(store))) == dict.fromkeys(
            STAR_TABLES, expected_count
        )
