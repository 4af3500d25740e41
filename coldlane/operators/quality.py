"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlane.functions.geo import is_latitude, is_longitude
from coldlane.functions.numeric import all_not_null, is_finite, or_false, or_zero
from coldlane.functions.readings import KEY_COLUMNS, is_humidity
from coldlane.operators.rows import count_copies

# Columns covered by the unique and not-null tests on the staged readings.
UNIQUE_COLUMN = "reading_id"
REQUIRED_COLUMNS = ("reading_id", "container_id", "timestamp")

# Four letters and seven digits. Unlike `$`, `\z` rejects a trailing newline.
CONTAINER_ID_PATTERN = r"\A[A-Z]{4}[0-9]{7}\z"

DIMENSION_KEYS = {
    "commodity_prices": ("commodity_type",),
    "city_prices": ("city", "commodity"),
    "container_metadata": ("container_id",),
    "market_price_data": ("market_id", "commodity_type"),
}


def check_unique(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return duplicate non-null keys with their `row_count`."""
    keys = df.where(all_not_null(*key_cols)).select(*key_cols)
    return count_copies(keys, "row_count").where(F.col("row_count") > 1)


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the given columns."""
    return df.where(~all_not_null(*columns))


def staging_violations(staged: DataFrame) -> dict[tuple[str, str], DataFrame]:
    """Return the violating keys or rows of each staging test, keyed by test name and column."""
    return {
        ("unique", UNIQUE_COLUMN): check_unique(staged, UNIQUE_COLUMN),
        **{
            ("not_null", name): check_not_null(staged, name)
            for name in REQUIRED_COLUMNS
        },
    }


def staging_test_report(staged: DataFrame) -> DataFrame:
    """Count the violations of every staging test in a single scan."""
    per_key = staged.groupBy(F.col(UNIQUE_COLUMN).alias("key")).agg(
        F.count(UNIQUE_COLUMN).alias("uses"),
        *(F.count_if(F.isnull(name)).alias(name) for name in REQUIRED_COLUMNS),
    )
    failures = {
        ("unique", UNIQUE_COLUMN): F.count_if(F.col("uses") > 1),
        **{("not_null", name): or_zero(F.sum(name)) for name in REQUIRED_COLUMNS},
    }
    results = [
        F.struct(
            F.lit(test).alias("test_name"),
            F.lit(name).alias("column_name"),
            count.alias("failures"),
            (count == 0).alias("passed"),
        )
        for (test, name), count in failures.items()
    ]
    return per_key.agg(F.array(*results).alias("results")).select(F.inline("results"))


def all_passed(report: DataFrame) -> bool:
    """Return whether every test in a report passed."""
    return report.where(~F.col("passed")).isEmpty()


def duplicate_reading_ids(readings: DataFrame) -> DataFrame:
    """Classify duplicate reading ids as a `replay` of one reading or a `collision` of several.

    Counts are aggregated in stages, so a hot key, such as an id that a faulty device sends with
    every reading, is reduced on the map side before each shuffle.
    """
    key_counts = count_copies(
        readings.where(F.isnotnull("reading_id")).select(*KEY_COLUMNS)
    )
    cause = F.when(F.col("distinct_readings") == 1, "replay").otherwise("collision")
    return (
        key_counts.groupBy("reading_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_readings"),
            F.count_distinct("container_id").alias("containers"),
        )
        .where(F.col("row_count") > 1)
        .withColumn("cause", cause)
    )


def split_invalid(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split readings into valid and invalid rows, listing each failed rule in `reasons`."""
    violations = {
        **{f"null_{name}": F.isnull(name) for name in REQUIRED_COLUMNS},
        "bad_temperature": ~or_false(is_finite("temperature_c")),
        "bad_humidity": ~or_false(is_humidity("humidity_pct")),
    }
    is_invalid = reduce(operator.or_, violations.values())
    reasons = F.concat_ws(
        ",", *(F.when(rule, reason) for reason, rule in violations.items())
    )
    return readings.where(~is_invalid), readings.where(is_invalid).withColumn(
        "reasons", reasons
    )


def check_identity(readings: DataFrame) -> DataFrame:
    """Return readings with a malformed container id or out-of-range coordinates. Nulls pass."""
    flags = {
        "bad_container_id": or_false(
            ~F.col("container_id").rlike(CONTAINER_ID_PATTERN)
        ),
        "bad_latitude": or_false(~is_latitude("gps_lat")),
        "bad_longitude": or_false(~is_longitude("gps_lon")),
    }
    flagged = readings.select(*KEY_COLUMNS, "gps_lat", "gps_lon").withColumns(flags)
    return flagged.where(reduce(operator.or_, map(F.col, flags)))


def check_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return primary key values that contain nulls or have duplicate or conflicting rows."""
    problem = (
        F.when(~all_not_null(*key_cols), "null_key")
        .when(F.col("distinct_rows") > 1, "conflicting")
        .when(F.col("row_count") > 1, "repeated")
    )
    return (
        count_copies(df)
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("problem", problem)
        .where(F.isnotnull("problem"))
    )


def dimension_key_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `check_key` on each table with its key from `DIMENSION_KEYS` and union the results."""

    def check_table(name: str) -> DataFrame:
        key = F.array(*DIMENSION_KEYS[name])
        return check_key(tables[name], DIMENSION_KEYS[name]).select(
            F.lit(name).alias("table_name"),
            F.get(key, 0).alias("first_key"),
            F.get(key, 1).alias("second_key"),
            "problem",
            "row_count",
            "distinct_rows",
        )

    return reduce(DataFrame.union, map(check_table, tables))
