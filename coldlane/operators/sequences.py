"""Skew-resistant ordered window calculations per key.

`Window.partitionBy("container_id")` sorts all readings of a high-volume device in one task.
This module splits the rows of a skewed key into slices of similar size instead. Windows run
within each slice, and a small table with one row per slice carries state across the boundaries.
Results match a plain window regardless of where the boundaries fall, and if no key is skewed
the query plan is the same as for a plain window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from coldlane.functions.numeric import column, or_zero
from coldlane.operators.rows import repartition_by_row_count
from coldlane.session import checkpoint, shuffle_partitions

# Minimum average number of rows per slice, regardless of table size.
MIN_SLICE_ROWS_SETTING = "spark.coldlane.minSliceRows"
MIN_SLICE_ROWS = 1000

SLICES_PER_TASK = 16

# A key counts as skewed, and is sliced, if it has at least about a quarter of one task's rows.
MIN_BOUNDARIES_PER_KEY = SLICES_PER_TASK // 4

# Maximum number of slice boundaries across all keys.
MAX_BOUNDARIES = 100_000

# Boundaries contain IDs and strings of arbitrary length. Above this size, use a shuffle join.
MAX_BROADCAST_BYTES = 64 * 2**20

Aggregate = Callable[[Column | str], Column]


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative sum, minimum or maximum of `value` from the start of a sequence to each row.

    `backward=True` accumulates from the end instead; `inclusive=False` excludes the current row.
    """

    aggregate: Aggregate
    value: Column | str
    backward: bool = False
    inclusive: bool = True

    def over(self, partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
        """Return the aggregate as a plain window expression."""
        # A frame ending at unboundedFollowing takes quadratic time, so reverse the sort instead.
        direction = F.desc if self.backward else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        frame = window.rowsBetween(
            Window.unboundedPreceding, 0 if self.inclusive else -1
        )
        return self.aggregate(self.value).over(frame)

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates, either of which may be null."""
        if self.aggregate is F.sum:
            return F.coalesce(left + right, left, right)
        return {F.min: F.least, F.max: F.greatest}[self.aggregate](left, right)


@dataclass(frozen=True)
class Sequences:
    """Rows ordered ascending within each key, nulls first. Construct with `Sequences.of`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_cuts: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *aggregates: Column,
        neighbours: Sequence[str] = (),
    ) -> Sequences:
        """Build sequences with one row per key and `order` value, applying `aggregates` to ties.

        Keys must not be null. If `neighbours` lists any of the order columns, the `previous` and
        `following` structs hold their lag and lead values. Skew detection eagerly reads `df`
        once, so pass a scan or a checkpoint rather than an expensive plan.
        """
        keyed_df = df.withColumn("_place", F.struct(*order))
        sample_df = checkpoint(_sample_slice_boundaries(keyed_df, keys))
        is_skewed = F.col("_share") >= MIN_BOUNDARIES_PER_KEY
        max_boundaries, size_bytes, max_tied_samples, row_count = sample_df.agg(
            F.max(F.when(is_skewed, F.size("_cuts"))),
            F.sum(F.when(is_skewed, F.col("_bytes"))),
            F.max("_draws"),
            or_zero(F.sum("_rows")),
        ).first()
        bounds = sample_df.where(is_skewed).select(*keys, "_cuts")
        bounds = (
            F.broadcast(bounds) if (size_bytes or 0) <= MAX_BROADCAST_BYTES else bounds
        )
        sliced = _with_slices(keyed_df, bounds, keys, max_boundaries or 0)
        unmerged = cls(sliced, keys, order, has_cuts=bool(max_boundaries))

        def merge_ties(rows: DataFrame) -> DataFrame:
            cols = [*unmerged._slice_key, *order]
            return (
                rows.groupBy(cols).agg(*aggregates)
                if aggregates
                else rows[cols].distinct()
            )

        # Merging ties after the window's shuffle saves a shuffle. If one sort key has enough
        # duplicates to overload a task, aggregate them on the map side first instead.
        if (max_tied_samples or 0) < MIN_BOUNDARIES_PER_KEY:
            merged = merge_ties(
                repartition_by_row_count(sliced, unmerged._slice_key, row_count)
            )
        else:
            merged = repartition_by_row_count(
                merge_ties(sliced), unmerged._slice_key, row_count
            )
        sequences = replace(unmerged, sliced=merged)
        return (
            sequences._with_neighbours(neighbours, unmerged)
            if neighbours
            else sequences
        )

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame, without the internal slice columns."""
        return self.sliced.drop("_is_cut", "_slice")

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Sequences:
        """Apply a function that filters rows or adds columns, preserving the slices."""
        return replace(self, sliced=func(self.sliced))

    def where(self, condition: Column) -> Sequences:
        """Filter rows without recomputing `previous` and `following`."""
        return replace(self, sliced=self.sliced.where(condition))

    def split_by(self, *cols: str) -> Sequences:
        """Add non-null columns to the partition keys, giving one sequence per combination."""
        return replace(self, keys=[*self.keys, *cols])

    def with_running(self, **aggs: RunningAggregate) -> Sequences:
        """Add one column for each running aggregate."""
        local_df = self.sliced.withColumns(
            {name: agg.over(self._slice_key, self.order) for name, agg in aggs.items()}
        )
        if not self.has_cuts:
            return replace(self, sliced=local_df)
        combined = {
            name: agg.combine(F.col(f"_carried_{name}"), F.col(name))
            for name, agg in aggs.items()
        }
        return self._carry(local_df, self._totals_of_other_slices(aggs), combined)

    def possible_changes(self, state_col: str) -> DataFrame:
        """Return rows where `state_col` changes, plus the first row of each slice."""
        previous_state = F.lag(F.struct(state_col)).over(self._within_slice)
        flagged = self.sliced.withColumn(
            "_repeats", F.struct(state_col).eqNullSafe(previous_state)
        )
        return flagged.where(~F.col("_repeats")).select(*self.rows.columns)

    def runs(self, ends: Column, **aggs: tuple[Aggregate, Column | str]) -> DataFrame:
        """Aggregate each run of consecutive rows into one row, numbered from 1 in `run_no`.

        A run ends at a row where `ends` is true. Each aggregate is a sum, minimum or maximum.
        Runs are aggregated within slices, and only partial results are merged across slices.
        """
        prior = RunningAggregate(F.sum, ends.cast("long"), inclusive=False)
        partial_runs = (
            self.sliced.withColumn(
                "run_no", or_zero(prior.over(self._slice_key, self.order)) + 1
            )
            .groupBy(*self._slice_key, "run_no")
            .agg(
                F.count_if(ends).alias("_ends"),
                *(
                    agg_func(value).alias(name)
                    for name, (agg_func, value) in aggs.items()
                ),
            )
        )
        if not self.has_cuts:
            return partial_runs.select(*self.keys, "run_no", *aggs)
        checkpointed = replace(self, sliced=checkpoint(partial_runs))
        offsets = checkpointed._totals_of_other_slices(
            {"runs": RunningAggregate(F.sum, "_ends")}
        )
        run_numbers = {"run_no": F.col("run_no") + or_zero("_carried_runs")}
        return (
            checkpointed._carry(checkpointed.sliced, offsets, run_numbers)
            .rows.groupBy(*self.keys, "run_no")
            .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in aggs.items()))
        )

    @property
    def _slice_key(self) -> list[str]:
        return [*self.keys, "_is_cut", "_slice"] if self.has_cuts else [*self.keys]

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(self._slice_key).orderBy(*self.order)

    def _with_neighbours(self, cols: Sequence[str], unmerged: Sequences) -> Sequences:
        values = F.struct(*cols)
        window = self._within_slice
        local_df = self.sliced.withColumns(
            {
                "previous": F.lag(values).over(window),
                "following": F.lead(values).over(window),
            }
        )
        if not self.has_cuts:
            return replace(self, sliced=local_df)
        cross_slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        carry_df = unmerged._per_slice(
            F.lag(F.max_by(values, "_place")).over(cross_slice_window).alias("_before"),
            F.lead(F.min_by(values, "_place")).over(cross_slice_window).alias("_after"),
        )
        combined = {
            "previous": F.coalesce("previous", "_before"),
            "following": F.coalesce("following", "_after"),
        }
        return self._carry(local_df, carry_df, combined)

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.sliced.where("_is_cut").groupBy(self._slice_key).agg(*aggregates)

    def _totals_of_other_slices(self, aggs: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the starting value of each running aggregate for every slice."""
        return self._per_slice(
            *(
                replace(agg, value=agg.aggregate(agg.value), inclusive=False)
                .over(self.keys, ["_slice"])
                .alias(f"_carried_{name}")
                for name, agg in aggs.items()
            )
        )

    def _carry(
        self, df: DataFrame, carry_df: DataFrame, updates: dict[str, Column]
    ) -> Sequences:
        """Join the state carried from other slices to each row and apply the column updates."""
        joined = df.join(carry_df, self._slice_key, "left")
        return replace(self, sliced=joined.withColumns(updates).select(*df.columns))


def _sample_slice_boundaries(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample a sorted list of candidate slice boundaries for each key.

    As in range partitioning, rows are sampled uniformly, so a key's sample count (`_share`) is
    proportional to its row count. Each bucket yields one sample, which caps the number of
    boundaries. `_draws` is the highest sample count for a single sort key, and the sum of `_rows`
    over all keys estimates the table's row count.
    """
    spark = df.sparkSession
    num_buckets = min(SLICES_PER_TASK * shuffle_partitions(spark), MAX_BOUNDARIES)
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
    return (
        df.select((F.rand(seed=0) * min_rows).alias("_ticket"), *keys, "_place")
        .where(F.col("_ticket") < 1)
        .groupBy(F.floor(F.col("_ticket") * num_buckets))
        .agg(
            F.min_by(F.struct(*keys, "_place"), "_ticket").alias("cut"),
            (F.count("*") * min_rows).alias("_rows"),
        )
        .select("cut.*", "_rows")
        .repartition(*keys)
        .groupBy(*keys, "_place")
        .agg(F.count("*").alias("_draws"), F.sum("_rows").alias("_rows"))
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list("_place")).alias("_cuts"),
            F.max("_draws").alias("_draws"),
            F.sum("_draws").alias("_share"),
            F.sum(F.octet_length(F.struct(*keys, "_place").cast("string"))).alias(
                "_bytes"
            ),
            F.sum("_rows").alias("_rows"),
        )
    )


def _with_slices(
    df: DataFrame, bounds: DataFrame, keys: Sequence[str], max_len: int
) -> DataFrame:
    """Assign slice indexes by binary search, counting a key's boundaries at or before each row."""
    if not max_len:
        return df
    sliced = df.join(bounds, list(keys), "left").withColumns(
        {"_is_cut": F.isnotnull("_cuts"), "_slice": F.lit(0)}
    )
    for step in (2**bit for bit in reversed(range(max_len.bit_length()))):
        increment_sql = f"if(get(_cuts, _slice + {step - 1}) <= _place, {step}, 0)"
        sliced = sliced.withColumn("_slice", F.expr(f"_slice + {increment_sql}"))
    return sliced.drop("_cuts")


def exact_median(df: DataFrame, keys: Sequence[str], value: Column | str) -> DataFrame:
    """Compute the exact `median` of each key's non-null values without moving them to one task."""
    values = df.select(*keys, column(value).alias("value")).dropna(subset="value")
    counts = Sequences.of(
        values, keys, ["value"], F.count("*").alias("copies")
    ).with_running(
        below=RunningAggregate(F.sum, "copies"),
        above=RunningAggregate(F.sum, "copies", backward=True),
    )
    is_middle_value = F.abs(F.col("below") - F.col("above")) <= F.col("copies")
    return (
        counts.rows.where(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg("value").alias("median"))
    )
