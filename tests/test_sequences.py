"""Test that sliced windows match standard window functions and split skewed keys."""

import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coldlane.operators.rows import COPIES_PER_CHUNK, repeat_rows
from coldlane.operators.sequences import RunningAggregate, Sequences, exact_median
from tests.compare import assert_same_rows, max_partition_rows, tuples


@pytest.fixture(scope="module", params=["heavy key", "heavy copies", "even keys"])
def points(request):
    rng = random.Random(3)
    keys = range(600) if request.param == "even keys" else [0] * 8 + [1, 2]
    rows = [(rng.choice(keys), rng.choice([None, *range(300)])) for _ in range(1500)]
    return rows + [(0, 7)] * 1000 * (request.param == "heavy copies")


@pytest.fixture(scope="module")
def rows(spark, points):
    return spark.createDataFrame(points, "key int, place int")


def test_lag_lead_and_running_aggregates_match_standard_windows(rows):
    sequences = Sequences.of(
        rows, ["key"], ["place"], F.count("*").alias("count"), neighbours=["place"]
    ).with_running(
        up_to=RunningAggregate(F.sum, "count"),
        most_before=RunningAggregate(F.max, "count", inclusive=False),
        least_after=RunningAggregate(F.min, "place", backward=True, inclusive=False),
    )
    window = Window.partitionBy("key").orderBy("place")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_cols = {
        "previous": F.lag(F.struct("place")).over(window),
        "following": F.lead(F.struct("place")).over(window),
        "up_to": F.sum("count").over(window),
        "most_before": F.max("count").over(preceding_window),
        "least_after": F.min("place").over(following_window),
    }
    assert_same_rows(
        sequences.rows, rows.groupBy("key", "place").count().withColumns(expected_cols)
    )


def test_runs_are_merged_across_slice_boundaries(rows, points):
    sequences = Sequences.of(rows.dropna(), ["key"], ["place"], neighbours=["place"])
    is_run_end = ~F.floor(F.col("place") / 70).eqNullSafe(
        F.floor(F.col("following.place") / 70)
    )
    runs = sequences.runs(is_run_end, first=(F.min, "place"), length=(F.sum, F.lit(1)))
    expected = []
    for key, group in groupby(
        sorted({p for p in points if p[1] is not None}), lambda p: p[0]
    ):
        key_runs = (list(run) for _, run in groupby(group, lambda p: p[1] // 70))
        expected += [
            (key, run_no, run[0][1], len(run)) for run_no, run in enumerate(key_runs, 1)
        ]
    assert tuples(runs) == expected


def test_median_is_exact(rows, points):
    non_null_points = sorted(point for point in points if point[1] is not None)
    medians = [
        (key, statistics.median(value for _, value in group))
        for key, group in groupby(non_null_points, lambda point: point[0])
    ]
    assert tuples(exact_median(rows, ["key"], "place")) == medians


def test_skewed_key_is_split_even_with_identical_timestamps(spark):
    skewed_df = spark.range(60_000).select(
        F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key"),
        F.lit(0).alias("time"),
        "id",
    )
    sliced_df = Sequences.of(skewed_df, ["key"], ["time", "id"]).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 5_000
    )


@pytest.mark.parametrize("copies", [0, 5_000])
@pytest.mark.parametrize("count", [4_000, 16_000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, rows_per_task, count, copies
):
    clamped_id = F.greatest("id", F.lit(0))
    df = spark.range(-copies, count).select(
        F.floor(clamped_id / 4).alias("key"), (clamped_id % 4).alias("place")
    )
    totals = Sequences.of(df, ["key"], ["place"]).with_running(
        up_to=RunningAggregate(F.sum, F.lit(1))
    )
    assert max_partition_rows(totals.rows) < 2 * rows_per_task
    assert tuples(totals.rows) == [(n // 4, n % 4, n % 4 + 1) for n in range(count)]


def test_repeat_rows_distributes_large_repeat_counts_across_tasks(spark):
    num_copies = 5 * COPIES_PER_CHUNK + 1
    repeated_df = repeat_rows(
        spark.createDataFrame([(num_copies,), (0,)], "times long"), F.col("times")
    )
    summary = repeated_df.withColumn("task", F.spark_partition_id()).agg(
        F.count("*"),
        F.count_distinct("copy_no"),
        F.max("copy_no"),
        F.count_distinct("task") > 1,
    )
    assert tuple(summary.first()) == (num_copies, num_copies, num_copies, True)
