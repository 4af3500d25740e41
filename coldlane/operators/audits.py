"""Data quality audits for model coverage, commodity names and alert accuracy."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions.numeric import or_false, or_zero
from coldlane.functions.readings import ALERT_THRESHOLD_C, is_alert
from coldlane.functions.spoilage import is_out_of_band
from coldlane.operators.arbitrage import (
    prune_dominated_loads,
    origin_baseline,
    build_priced_candidates,
)
from coldlane.operators.rows import count_copies
from coldlane.operators.spoilage import attach_profile, time_to_spoilage
from coldlane.operators.state import container_state, valid_readings
from coldlane.session import checkpoint


def _distinct_keys_with_flag(df: DataFrame, key_col: str, flag_col: str) -> DataFrame:
    """Return the distinct non-null values of `key_col` with `flag_col` set to true."""
    return df.select(key_col).dropna().distinct().withColumn(flag_col, F.lit(True))


def model_coverage(
    readings: DataFrame, profiles: DataFrame, metadata: DataFrame, markets: DataFrame
) -> DataFrame:
    """Report the first pipeline stage that drops each known container, or `covered` if none."""
    state = checkpoint(container_state(readings))
    reading_counts = count_copies(readings.select("container_id").dropna(), "readings")
    profit_stats = (
        build_priced_candidates(
            time_to_spoilage(state, profiles), prune_dominated_loads(metadata), markets
        )
        .groupBy("container_id")
        .agg(
            F.count("profit").alias("profits"), origin_baseline().alias("origin_profit")
        )
    )
    status = (
        F.when(F.isnull("readings"), "no_readings")
        .when(F.isnull("total_valid_readings"), "no_valid_readings")
        .when(F.isnull("has_profile"), "no_profile")
        .when(F.isnull("has_metadata"), "no_metadata")
        .when(F.isnull("profits"), "no_market")
        .when(F.col("profits") == 0, "no_profit")
        .when(F.isnull("origin_profit"), "no_origin_baseline")
        .otherwise("covered")
    )
    coverage = (
        reading_counts.join(state, "container_id", "left")
        .join(profit_stats, "container_id", "left")
        .join(
            _distinct_keys_with_flag(profiles, "commodity_type", "has_profile"),
            "commodity_type",
            "left",
        )
        .join(
            _distinct_keys_with_flag(metadata, "container_id", "has_metadata"),
            "container_id",
            "full",
        )
    )
    return coverage.select(
        "container_id",
        or_zero("readings").alias("readings"),
        "commodity_type",
        status.alias("status"),
    )


def _normalize_name(col_name: str) -> Column:
    """Normalize a string column to Unicode NFC, lowercase it and trim surrounding spaces."""

    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.trim(F.lower(normalize_nfc(col_name)))


def commodity_name_matching(
    readings: DataFrame,
    profiles: DataFrame,
    prices: DataFrame,
    markets: DataFrame,
    max_edits: int = 2,
) -> DataFrame:
    """Fuzzy-match each commodity spelling to a profile and flag the tables that contain it.

    Only distinct spellings are compared, and only to names within `max_edits` of their length.
    """
    spellings = count_copies(readings.select("commodity_type").dropna(), "readings")
    length = F.length("listed")
    profile_names = profiles.select(
        F.col("commodity_type").alias("suggested_name"),
        _normalize_name("commodity_type").alias("listed"),
    ).withColumn(
        "length", F.explode(F.sequence(length - max_edits, length + max_edits))
    )
    edit_distance = F.levenshtein("written", "listed", max_edits)
    match = F.struct(
        edit_distance.alias("edit_distance"),
        (F.col("suggested_name") != F.col("commodity_type")).alias("is_inexact"),
        "suggested_name",
    )
    matched = (
        spellings.withColumn("written", _normalize_name("commodity_type"))
        .withColumn("length", F.length("written"))
        .join(profile_names, "length", "left")
        .groupBy("commodity_type", "readings")
        .agg(F.min(F.when(edit_distance >= 0, match)).alias("best"))
    )
    lookup_tables = {
        "has_profile": profiles,
        "has_price": prices,
        "has_market": markets,
    }
    for flag, table in lookup_tables.items():
        matched = matched.join(
            _distinct_keys_with_flag(table, "commodity_type", flag),
            "commodity_type",
            "left",
        )
    return matched.select(
        "commodity_type",
        "readings",
        *(or_false(flag).alias(flag) for flag in lookup_tables),
        "best.suggested_name",
        "best.edit_distance",
    )


def alert_rule_audit(
    readings: DataFrame, profiles: DataFrame, threshold: float = ALERT_THRESHOLD_C
) -> DataFrame:
    """Compare the fleet-wide alert and device anomaly flag to each commodity's temperature band."""
    alert = is_alert("temperature_c", threshold)
    out_of_band = is_out_of_band()
    flagged = or_false("anomaly")
    outcomes = {
        "readings": F.lit(True),
        "true_alerts": alert & out_of_band,
        "false_alerts": alert & ~out_of_band,
        "missed_excursions": ~alert & out_of_band,
        "quiet_in_band": ~alert & ~out_of_band,
        "flagged_in_band": flagged & ~out_of_band,
        "unflagged_excursions": ~flagged & out_of_band,
    }
    counts = (
        attach_profile(valid_readings(readings), profiles)
        .groupBy("commodity_type")
        .agg(
            *(F.count_if(condition).alias(name) for name, condition in outcomes.items())
        )
    )
    return (
        profiles.select("commodity_type")
        .join(counts, "commodity_type", "left")
        .fillna(0)
    )
