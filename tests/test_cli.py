"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import inspect
import shlex
import shutil

import pytest

from sensorloom.cli import build_parser, main, reports
from sensorloom.sinks.star import StarStore
from sensorloom.sources.tables import table_path
from tests.support import rows
from tests.support.compare import rows_of
from tests.support.concurrent import started_cases
from tests.support.rows import at, make_message, make_post


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("tables")
    readings = [
        rows.make_reading("s1", label, at(hour), 20.0 + hour % 5)
        for label in ("Celsius", "Humidity")
        for hour in range(30)
    ]
    rows.write_tables(
        input_dir,
        webhook_posts=[
            make_post(
                1, [make_message(1), make_message(2, networkID="9", rawData="1%7c0")]
            )
        ],
        history_pages=[rows.make_page(1, [rows.make_record(3)])],
        device_lists=rows.device_lists(),
        legacy_messages=[rows.legacy_row(4)],
        sensors=[rows.make_sensor("s1", "Hall")],
        data_types=[{"data_type_id": "type-1", "data_type": "Percentage"}],
        plot_labels=rows.labels("Celsius", "Humidity"),
        readings=readings,
        reading_status=map(rows.status, readings),
        weather_polls=[
            rows.make_poll(metric, at(hour), float(hour % period))
            for metric, period in (("temperature", 5), ("solar", 3))
            for hour in range(30)
        ],
        logon_events=[{"logon_id": 1, "logon_at": at(0), "client_host": "10.0.0.1"}],
    )
    for name in ("webhook_posts", "weather_polls", "logon_events", "readings"):
        (input_dir / name).mkdir()
        shutil.copy(table_path(str(input_dir), name), input_dir / name)
    (input_dir / "solar.csv").write_text(f"station,time,value\nA,{at(0)},1\n")
    (input_dir / "workbook").mkdir()
    (input_dir / "workbook" / "sheet.csv").write_text(",sensor_name\n0,Hall\n")
    return input_dir


def build_cli_args(command, data_dir, target):
    """Split a command into arguments, replacing ``@`` with ``data_dir`` and adding ``--target``."""
    return [*shlex.split(command.replace("@", str(data_dir))), "--target", str(target)]


@pytest.fixture
def run(spark, data_dir, target, capsys):
    """Provide a function that runs a command against the target and returns its stdout."""

    def run_command(command, output_dir=target):
        main(build_cli_args(command, data_dir, output_dir), spark)
        return capsys.readouterr().out

    return run_command


LEGACY_SOURCE_ARGS = "--source @/legacy_messages.parquet"

# Maps each command to (output table to check, file format, expected row count).
JOBS = {
    "validate-posts --data @ --network 9": ("post_verdicts", "parquet", 1),
    "archive-posts --table webhook_posts=@/webhook_posts": (
        "sensor_messages",
        "csv",
        2,
    ),
    "flatten-posts --data @": ("cells", "csv", 34),
    "export-history --data @ --from-day 2021-09-01": ("records", "csv", 1),
    "merge-history --data @": ("messages", "csv", 1),
    "pivot-history --data @ --aggregate max": ("cells", "parquet", 2),
    "backfill-history --data @": ("readings", "parquet", 2),
    "unify-messages --data @": ("messages", "parquet", 4),
    f"migrate-legacy {LEGACY_SOURCE_ARGS} --delimiters ;": ("readings", "parquet", 1),
    f"normalise-legacy {LEGACY_SOURCE_ARGS}": ("loaded_rows", "csv", 2),
    "import-sheets --workbook @/workbook": ("quarantined_sheet_rows", "parquet", 1),
    f"export-legacy {LEGACY_SOURCE_ARGS}": ("sensor_rows", "csv", 2),
    f"pivot-legacy {LEGACY_SOURCE_ARGS}": ("wide_tables", "csv", 1),
    "resample-weather --data @ --period-minutes 120": ("hourly", "csv", 15),
    "join-weather --series solar=@/solar.csv": ("joined", "csv", 1),
    "merge-weather --data @ --fetch 1": ("hourly_weather", "parquet", 60),
    "merge-logons --data @ --load monday": ("blocked_addresses", "parquet", 1),
    "export-readings --data @": ("readings", "csv", 60),
    "report split_measurands --data @ --format json": ("split_measurands", "json", 2),
    "report indoor_outdoor_lag --data @": ("indoor_outdoor_lag", "parquet", 13),
    "resample-readings --data @ --period-minutes 30": ("resampled", "parquet", 118),
    "quantity-tables --data @": ("humidity", "parquet", 30),
    "compact-status --data @": ("message_status", "parquet", 30),
    "sketch-days --data @ --load all": ("daily_sketches", "parquet", 2),
    "fit-temperature --data @ --test-from 2021-09-02": (
        "temperature_fits",
        "parquet",
        1,
    ),
    "cluster-rooms --data @": ("cluster_members", "parquet", 1),
    "stream-ingest --source @/webhook_posts --network all": ("readings", "parquet", 4),
    "stream-messages --source @/webhook_posts --max-files 1": (
        "messages",
        "parquet",
        2,
    ),
    "stream-sensor-state --source @/webhook_posts": ("sensor_states", "parquet", 1),
    "stream-measurands --source @/webhook_posts": ("hourly_measurands", "parquet", 2),
    "stream-silence --source @/webhook_posts": ("last_signs", "parquet", 1),
    "stream-weather --source @/weather_polls": ("hourly_weather", "parquet", 60),
    "stream-logons --source @/logon_events --data @": (
        "blocked_addresses",
        "parquet",
        1,
    ),
    "stream-pairs --source @/readings --polls @/weather_polls --data @": (
        "pairs",
        "parquet",
        30,
    ),
}


@pytest.fixture(scope="class")
def outputs(request, spark, data_dir, tmp_path_factory):
    target_root = tmp_path_factory.mktemp("targets")

    def run_job(command):
        target = target_root / str(list(JOBS).index(command))
        args = build_parser().parse_args(build_cli_args(command, data_dir, target))
        return args.run(spark, args)

    with started_cases(request, "command", run_job) as futures:
        yield futures


class TestJobs:
    @pytest.mark.parametrize(
        "command", JOBS, ids=lambda command: command.split(" --")[0]
    )
    def test_writes_expected_row_count(self, spark, outputs, command):
        table_name, file_format, row_count = JOBS[command]
        paths = outputs[command].result().paths(table_name)
        assert spark.read.load(paths, file_format, header=True).count() == row_count


def test_store_lifecycle(spark, run, target, tmp_path):
    def load_readings():
        return StarStore(spark, target).read("readings")

    run("copy-store --data @")
    run("ingest-posts --data @ --network 9 --name-prefixes Hal")
    assert rows_of(load_readings().where("measurand_pos IS NOT NULL"), "raw_data") == [
        ("",),
        ("1",),
    ]

    for command in (
        "delete-duplicates",
        "merge-twins",
        "renumber networks 4100 1",
        "compact-store",
    ):
        run(command)
    assert load_readings().count() == 62
    assert "/sensors/load=" in run("list-unused")

    output_dir = str(tmp_path / "reports")
    assert spark.read.parquet(
        run(f"check-store --store {target}", output_dir).split()[1]
    ).isEmpty()
    health_path = run(
        f"report sensor_health_daily --store {target}", output_dir
    ).split()[1]
    assert rows_of(spark.read.parquet(health_path), "messages", "min_battery") == [
        (6, 90),
        (25, 90),
    ]

    assert "sensor_voltage" in run("cascade-delete --network-ids 1")
    assert load_readings().isEmpty()


def test_deployment_actions(spark, run, target):
    for action, row_count in (("create", 0), ("load --data @", 60), ("empty", 0)):
        run(f"deploy-store {action}")
        assert StarStore(spark, target).read("readings").count() == row_count
    run("deploy-store drop")
    with pytest.raises(SystemExit, match="no star store"):
        run("merge-twins")


def test_forecasts_from_saved_model(spark, run, data_dir, tmp_path):
    model_args = f"--data {data_dir} --model {tmp_path / 'model'}"
    main(shlex.split(f"train-humidity {model_args} --until-day 2021-09-02"), spark)
    forecasts_path = run(
        f"forecast-humidity {model_args} --from-day 2021-09-02"
    ).split()[1]
    assert spark.read.parquet(forecasts_path).count() == 7


def test_counts_distinct_from_stored_sketches(spark, run, target):
    run("sketch-days --data @ --load all")
    date_args = "--from-day 2021-09-02 --until-day 2021-09-09"
    counts_path = run(f"count-distinct --sketches {target} {date_args}").split()[1]
    assert rows_of(spark.read.parquet(counts_path), "approx_messages") == [(6,), (6,)]


def test_missing_input_error_includes_table_name(run):
    with pytest.raises(SystemExit, match="reads webhook_posts"):
        run("archive-posts")


def test_report_input_tables_match_parameter_names():
    aliases = {"logons": "logon_events"}
    for builder, *tables in (reports.REPORTS | reports.SITE_REPORTS).values():
        for parameter, table in (
            inspect.signature(builder).bind(*tables).arguments.items()
        ):
            assert table.endswith(aliases.get(parameter, parameter))


@pytest.mark.parametrize("command", ["", "report", "ingest-posts", "pivot-history"])
def test_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command.split(), "--help"])
    assert "usage: sensorloom" in capsys.readouterr().out
