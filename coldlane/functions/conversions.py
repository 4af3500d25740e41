"""Parse strings from devices and spreadsheets into typed values. Invalid input becomes null."""

from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coldlane.schemas import FLAG, INSTANT, NUMBER

# Writer options for ISO 8601 in UTC. Spark's default format would drop the microseconds.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

# CSV options for RFC 4180 quoting: inner quotes are doubled, and no other character is special.
CSV_QUOTING = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# Spark's casts are too permissive: they parse "2025" as a timestamp and "41F" as 41 degrees.
_ZONED_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
_ZONED_MINUTE = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(Z|[+-]\d\d(:?\d\d)?)\z"
_LOCAL_TIME = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_NUMBER = r"\A\s*([+-]?((\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?|Infinity)|NaN)\s*\z"


@cache
def checked_zone(zone: str) -> str:
    """Validate and return a time zone. One unknown to Spark would make all local times null."""
    check_sql = "SELECT try_cast('2000-01-01 00:00:00 ' || ? AS TIMESTAMP) IS NULL"
    if (
        zone != "UTC"
        and SparkSession.active().sql(check_sql, [zone.strip() or "?"]).first()[0]
    ):
        raise ValueError(
            f"{zone!r} is no time zone; use a name like Europe/Berlin or +02:00"
        )
    return zone


def parse_timestamp(text: Column, sender_zone: str = "UTC") -> Column:
    """Parse ISO 8601 with an offset or Z, or `yyyy-MM-dd HH:mm:ss` in the sender's time zone."""
    zoned_text = (
        F.when(text.rlike(_ZONED_TIME), text)
        .when(
            text.rlike(_LOCAL_TIME),
            F.concat(text, F.lit(f" {checked_zone(sender_zone)}")),
        )
        .when(
            text.rlike(_ZONED_MINUTE), F.regexp_replace(text, _ZONED_MINUTE, "$1:00$2")
        )
    )
    return zoned_text.try_cast(INSTANT)


def to_number(text: Column) -> Column:
    """Parse a decimal number, `NaN` or `Infinity`."""
    return F.when(text.rlike(_NUMBER), text.try_cast(NUMBER))


def to_flag(text: Column) -> Column:
    """Parse a boolean from `true`, `false` (case-insensitive), 1 or 0."""
    return F.when(F.lower(text).isin("true", "false", "1", "0"), text.try_cast(FLAG))


def schema_casts(schema: StructType, sender_zone: str = "UTC") -> dict[str, Column]:
    """Build a `withColumns` mapping that casts string columns to their types in `schema`."""
    converters = {
        INSTANT: lambda text: parse_timestamp(text, sender_zone),
        NUMBER: to_number,
        FLAG: to_flag,
    }
    return {
        field.name: converters[field.dataType](F.col(field.name))
        for field in schema
        if field.dataType in converters
    }
