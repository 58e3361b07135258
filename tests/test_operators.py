"""Tests comparing distributed operators with brute-force Python reference implementations."""

from __future__ import annotations

import itertools
import statistics
from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from sensorloom.functions.times import minutes_interval
from sensorloom.operators import frames, ordered, pivot, series_join
from sensorloom.operators.components import connected_components, linked_groups
from sensorloom.operators.flatten import flatten_structs
from sensorloom.operators.joins import lookup_join, exclude_existing_keys
from sensorloom.operators.medians import medians, value_counts
from sensorloom.operators.regression import with_linear_fit
from sensorloom.operators.resample import interpolate_hours, resample_mean
from sensorloom.operators.time_joins import join_as_of, join_within
from tests.support.compare import assert_same_rows, rows_of
from tests.support.rows import at, make_df
from tests.support.session import settings


def group_by_key(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


@pytest.fixture(scope="module")
def points():
    """Return (key, time, state) rows for dense, sparse, constant and single-point series."""
    rng = Random(1)
    return [
        (key, at(minutes=minute), int(rng.random() < probability))
        for key, count, probability in (
            ("dense", 900, 0.2),
            ("sparse", 30, 0.4),
            ("flat", 80, 0),
            ("one", 1, 0),
        )
        for minute in sorted(rng.sample(range(2000), count))
    ]


@pytest.fixture(params=["hours", "balanced"])
def blocked(request, spark, points):
    df = make_df(spark, "key time state", points)
    if request.param == "hours":
        return ordered.assign_hour_blocks(df, "time")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return ordered.assign_balanced_blocks(df, ["key"], ["time"])


def test_skewed_key_is_split_across_blocks(blocked):
    block_sizes_df = blocked.where("key = 'dense'").groupBy(ordered.BLOCK).count()
    assert max(size for (size,) in rows_of(block_sizes_df, "count")) < 900 / 4


def test_lead_columns_cross_block_boundaries(blocked, points):
    expected = [
        (key, *row, *next_row)
        for key, series in group_by_key(points).items()
        for row, next_row in zip(series, [*series[1:], (None, None)])
    ]
    assert_same_rows(
        rows_of(ordered.with_lead_columns(blocked, ["key"], "time", ["state"])),
        expected,
    )


def test_row_numbers_continue_across_block_boundaries(blocked, points):
    expected = [
        (key, *row, row_number)
        for key, series in group_by_key(points).items()
        for row_number, row in enumerate(series, 1)
    ]
    assert_same_rows(
        rows_of(ordered.with_row_numbers(blocked, ["key"], ["time"], "number")),
        expected,
    )


@pytest.mark.parametrize(
    ("gap_minutes", "min_points"), [(None, 1), (None, 4), (70, 1), (5, 3)]
)
def test_runs_merge_across_block_boundaries(blocked, points, gap_minutes, min_points):
    expected = []
    for key, series in group_by_key(points).items():
        runs = [[series[0]]]
        for (prev_time, prev_state), (time, state) in itertools.pairwise(series):
            has_gap = gap_minutes and time - prev_time >= timedelta(minutes=gap_minutes)
            if has_gap or state != prev_state:
                runs.append([])
            runs[-1].append((time, state))
        start_times = [run[0][0] for run in runs]
        expected += [
            (key, run[0][1], run[0][0], run[-1][0], len(run), next_time)
            for run, next_time in zip(runs, [*start_times[1:], None])
            if len(run) >= min_points
        ]
    gap_threshold = minutes_interval(gap_minutes) if gap_minutes else None
    runs_df = ordered.collapse_runs(
        blocked,
        ["key"],
        ["time"],
        same=["state"],
        gap_below=gap_threshold,
        min_points=min_points,
    )
    assert_same_rows(
        rows_of(runs_df.drop(ordered.BLOCK, ordered.LOCAL_RUN_ID)), expected
    )


def test_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        None: [1.0, 1e9],
        "single": [-4.0],
        "around zero": [-0.001, 0.0, 0.0, 0.001, -7.0, 3.0],
        "narrow": [1000 + rng.random() for _ in range(2000)],
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-6, 9) for _ in range(2001)],
        "repeated": [float(rng.randrange(3)) for _ in range(1000)],
    }
    df = make_df(
        spark, "key value", [(key, v) for key in groups for v in [*groups[key], None]]
    )
    assert_same_rows(
        rows_of(medians(value_counts(df, ["key", "value"]), ["key"], "value")),
        [
            (key, statistics.median(v), statistics.median_low(v))
            for key, v in groups.items()
        ],
    )


def test_linked_groups_handle_long_chain_and_high_degree_link(spark):
    chain = Random(3).sample(range(100, 400), 300)
    edges = [
        (member, f"link {n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(member, "crowded") for member in range(1000, 3000)] + [(-5, "alone")] * 2
    groups_df = linked_groups(make_df(spark, "member link", edges), "member", "link")
    assert_same_rows(
        rows_of(groups_df),
        [
            (member, 100, 300, 301, int(member in (chain[0], chain[-1])))
            for member in chain
        ]
        + [(member, 1000, 2000, 1, 0) for member in range(1000, 3000)]
        + [(-5, -5, 1, 1, 1)],
    )


def test_connected_components_converges_on_long_chain(spark):
    edges_df = spark.range(200_000).select(
        col("id").alias("node"), (col("id") + 1).alias("other")
    )
    assert rows_of(connected_components(edges_df).groupBy("lowest").count()) == [
        (0, 200_001)
    ]


def test_unlinked_members_form_singleton_groups(spark):
    groups_df = linked_groups(
        make_df(spark, "member link", [(1, "a"), (2, "b")]), "member", "link"
    )
    assert rows_of(groups_df, "member", "group_id") == [(1, 1), (2, 2)]


def test_as_of_and_range_joins_match_brute_force(spark):
    rng = Random(4)
    event_times = [
        at(minutes=rng.randrange(600), microseconds=rng.choice([-1, 0, 1]))
        for _ in range(600)
    ]
    poll_times = [at(minutes=minute) for minute in rng.sample(range(600), 40)]
    events_df = make_df(spark, "time", zip(event_times))
    polls_df = make_df(spark, "stamp", zip(poll_times))
    tolerance = timedelta(minutes=12)
    assert_same_rows(
        rows_of(join_as_of(events_df, polls_df, "time", "stamp", 12)),
        [
            (t, max((p for p in poll_times if t - tolerance <= p <= t), default=None))
            for t in event_times
        ],
    )
    assert_same_rows(
        rows_of(join_within(events_df, polls_df, "time", "stamp", 12)),
        [(t, p) for t in event_times for p in poll_times if abs(t - p) <= tolerance],
    )


@pytest.mark.parametrize("values_per_lane", [1, 1000])
def test_series_join_returns_cartesian_product_for_duplicate_keys(
    spark, monkeypatch, values_per_lane
):
    monkeypatch.setattr(series_join, "VALUES_PER_LANE", values_per_lane)
    series = {
        "a": [
            (1, 1.0),
            (1, 1.0),
            (2, None),
            (2, 2.0),
            (None, 5.0),
            *((3, n / 2) for n in range(9)),
        ],
        "b": [
            (1, 7.0),
            (1, 7.0),
            (1, 7.0),
            (3, 1.0),
            (3, 2.0),
            (3, 2.0),
            (4, None),
            (None, 6.0),
        ],
        "c": [(2, 9.0), (5, 9.0)],
    }
    grouped_series = [group_by_key(rows) for rows in series.values()]
    expected = [
        (key, *(value for (value,) in combination))
        for key in (1, 2, 3, 4, 5, None)
        for combination in itertools.product(
            *(groups.get(key, [(None,)]) for groups in grouped_series)
        )
    ]
    series_dfs = {
        name: make_df(spark, f"key {name}", rows) for name, rows in series.items()
    }
    assert_same_rows(
        rows_of(series_join.outer_join_series(series_dfs, ["key"])), expected
    )


def test_repeat_rows_handles_counts_above_chunk_size(spark):
    repeat_count = 2 * frames.REPEAT_CHUNK_SIZE + 1
    repeated_df = frames.repeat_rows(
        make_df(spark, "times", [(repeat_count,), (1,), (None,)]), "times", "copy"
    )
    assert rows_of(repeated_df) == [
        (1, 0),
        *((repeat_count, i) for i in range(repeat_count)),
        (None, 0),
    ]


def test_resampling_keeps_empty_periods(spark):
    df = make_df(
        spark,
        "key time value",
        [("a", at(10.1), 1.0), ("a", at(10.4), 2.0), ("a", at(11.5), 5.0)],
    )
    assert rows_of(resample_mean(df, ["key"], "time", "value", 30).drop("key")) == [
        (at(10), 2, 1.5),
        (at(10.5), 0, None),
        (at(11), 0, None),
        (at(11.5), 1, 5.0),
    ]


def test_only_short_gaps_are_interpolated(spark):
    hourly_df = make_df(
        spark,
        "key time value",
        [("a", at(0), 0.0), ("a", at(3), 3.0), ("a", at(7), 9.0)],
    )
    assert rows_of(
        interpolate_hours(hourly_df, ["key"], "time", "value", 2).drop("key")
    ) == [
        (at(0), 0.0, False),
        (at(1), 1.0, True),
        (at(2), 2.0, True),
        (at(3), 3.0, False),
        (at(7), 9.0, False),
    ]


def test_duplicate_pivot_cells_are_summed_or_concatenated_in_order(spark):
    chunk_start = 3 * pivot.CONCAT_CHUNK_ROWS
    df = make_df(
        spark,
        "cell row text",
        [
            (1, chunk_start, "2.5"),
            (1, -1, "1.5"),
            (1, chunk_start + 1, "x"),
            (2, 0, ""),
        ],
    )
    aliases = {"text": "result"}
    assert rows_of(pivot.concat_text_cells(df, ["cell"], aliases, ["row"])) == [
        (1, "1.52.5x"),
        (2, ""),
    ]
    assert rows_of(pivot.aggregate_numeric_cells(df, ["cell"], aliases)) == [
        (1, 4.0, 3),
        (2, None, 1),
    ]


def test_linear_fit_matches_least_squares_and_ignores_constant_feature(spark):
    rng = np.random.default_rng(5)
    features = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 3))
    target = features @ [1.0, -2.0, 0.5] + 7 + rng.normal(size=60)
    rows = [(0, n, *features[n].tolist(), 4.0, float(target[n])) for n in range(60)]
    feature_columns = ["a", "flat", "b", "c"]
    df = make_df(spark, "key n a b c flat y", rows)
    fit = with_linear_fit(
        df, ["key"], feature_columns, "y", trains=col("n") < 40
    ).first()
    expected = np.linalg.lstsq(np.c_[np.ones(40), features[:40]], target[:40])[0]
    assert [fit.intercept, fit.a_weight, fit.b_weight, fit.c_weight] == pytest.approx(
        expected
    )
    assert fit.flat_weight == 0


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = make_df(spark, "key", [(1,), (None,)])
    lookup_df = make_df(spark, "key name", [(1, "a"), (None, "b")])
    assert rows_of(lookup_join(df, lookup_df, ["key"])) == [(1, "a"), (None, None)]
    assert rows_of(lookup_join(df, lookup_df, ["key"], null_safe=True)) == [
        (1, "a"),
        (None, "b"),
    ]


def test_excludes_existing_keys_without_deduplicating_new_keys(spark):
    incoming_df = make_df(spark, "key", zip([1, 2, 2, None]))
    existing_df = make_df(spark, "key", zip([1, 1, 3, None]))
    assert rows_of(exclude_existing_keys(incoming_df, existing_df, ["key"])) == [
        (2,),
        (2,),
    ]


def test_structs_flatten_to_dotted_columns(spark):
    nested_df = spark.sql(
        "SELECT 1 AS id, named_struct('b', named_struct('c', 2), 'd', array(3)) AS a"
    )
    assert flatten_structs(nested_df).first().asDict() == {
        "id": 1,
        "a.b.c": 2,
        "a.d": [3],
    }
