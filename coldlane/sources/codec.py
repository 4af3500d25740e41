"""Encode and decode readings as JSON messages.

There are two message formats. Fleet devices send an ISO 8601 timestamp, a string ID and a boolean
flag. Live devices send a local timestamp without a time zone, an integer ID, a 0/1 flag and no
longitude. Values are therefore parsed as strings first and then cast to their target types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldlane.functions import strict_json
from coldlane.functions.conversions import ISO_TIMESTAMP_OPTIONS, schema_casts
from coldlane.functions.numeric import or_zero
from coldlane.operators.rows import with_column_computed_once
from coldlane.schemas import BYTES, INSTANT, INTEGER, READINGS, TEXT, schema

REJECTED_MESSAGES = schema(
    topic_partition=INTEGER,
    message_offset=INTEGER,
    arrived_at=INSTANT,
    reason=TEXT,
    payload_bytes=INTEGER,
    payload=BYTES,
)

_READINGS_AS_TEXT = schema(**dict.fromkeys(READINGS.names, TEXT))


def payload_text() -> Column:
    """Return the message payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast(TEXT))


def with_json_fields(df: DataFrame, text: Column) -> DataFrame:
    """Add a `fields` struct of nine strings, or null unless `text` is exactly one JSON object."""
    parsed = with_column_computed_once(
        df, "fields", strict_json.try_parse_object(text, _READINGS_AS_TEXT)
    )
    fields = strict_json.object_fields(text, F.col("fields"), _READINGS_AS_TEXT)
    return parsed.withColumn("fields", fields)


def decode_json(df: DataFrame, text: Column, sender_zone: str = "UTC") -> DataFrame:
    """Add the nine reading columns and an `accepted` flag, true if `text` is one JSON object.

    Values that are missing or cannot be cast become null, and unknown keys are ignored.
    Timestamps without a time zone are interpreted in `sender_zone`.
    """
    values = {name: F.col("fields")[name] for name in READINGS.names}
    for field in READINGS:
        if field.dataType == TEXT:
            values[field.name] = strict_json.scalar_text(
                text, field.name, values[field.name]
            )
    return (
        with_json_fields(df, text)
        .withColumns({**values, "accepted": F.isnotnull("fields")})
        .withColumns(schema_casts(READINGS, sender_zone))
        .drop("fields")
    )


def decode_messages(messages: DataFrame, sender_zone: str = "UTC") -> DataFrame:
    """Decode all topic messages. Split the result with `accepted_readings` and `rejections`."""
    return decode_json(messages, payload_text(), sender_zone)


def accepted_readings(decoded: DataFrame) -> DataFrame:
    """Return the successfully decoded readings, including duplicates."""
    return decoded.where("accepted").select(*READINGS.names)


def decode_readings(messages: DataFrame, sender_zone: str = "UTC") -> DataFrame:
    """Return one reading for each message whose payload is a JSON object."""
    return accepted_readings(decode_messages(messages, sender_zone))


def rejections(decoded: DataFrame) -> DataFrame:
    """Return the messages that failed to decode, with the rejection reason and raw payload."""
    payload_size = or_zero(F.octet_length("payload")).cast(INTEGER)
    reason = (
        F.when(payload_size == 0, "empty")
        .when(payload_text().isNull(), "not_utf8")
        .when(~strict_json.is_json(payload_text()), "not_json")
        .otherwise("not_object")
    )
    rejected = decoded.where(~F.col("accepted"))
    return rejected.withColumns(
        {"reason": reason, "payload_bytes": payload_size}
    ).select(*REJECTED_MESSAGES.names)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize readings to a JSON `value` column, with all nine keys and no loss of precision."""
    options = {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}
    return readings.select(F.to_json(F.struct(*READINGS.names), options).alias("value"))
