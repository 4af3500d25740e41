"""Tests for message decoding and encoding. All payloads, valid or malformed, are synthetic."""

import json
from types import SimpleNamespace
from unittest.mock import Mock

from pyspark.sql import functions as F

from coldlane import schemas
from coldlane.operators.delivery import message_schema_drift
from coldlane.sources import codec
from coldlane.sources.topic import (
    Topic,
    as_messages,
    read_topic,
    topic_writer,
    write_topic,
)
from tests.builders import (
    SERIALIZATION_EDGE_CASES,
    NULL_READING,
    at,
    corrupted_copies,
    message,
    reading,
    table,
)
from tests.compare import assert_same_rows, records, tuples


def messages(spark, payloads):
    return table(
        spark, [message(*args) for args in enumerate(payloads)], schemas.MESSAGES
    )


def test_malformed_messages_are_rejected_with_first_matching_reason(spark):
    reasons = {
        None: "empty",
        b"": "empty",
        b'{"unit": "\xb0C"}': "not_utf8",
        b'"\xed\xa0\x80"': "not_utf8",
        **dict.fromkeys(
            [b" ", b"hello", b'{"a": 1', b"{'a': 1}", b'{"a": NaN}'], "not_json"
        ),
        **dict.fromkeys(
            [b"{} x", b"{}{}", b"{},{}", b"{}] x", b"{},{}]", b"1,2"], "not_json"
        ),
        **dict.fromkeys(
            [b"[{}]", b"[]", b"null", b"7", b'"{}"', b"true"], "not_object"
        ),
    }
    decoded = codec.decode_messages(messages(spark, [*reasons, b" {}\n"]))
    rejected = tuples(codec.rejections(decoded), "message_offset", "payload", "reason")
    assert rejected == [(offset, *pair) for offset, pair in enumerate(reasons.items())]
    assert records(codec.accepted_readings(decoded)) == [NULL_READING]


def test_fuzzed_message_rejections_match_python_json_parser(spark):
    def get_rejection_reason(payload):
        try:
            parsed = json.loads(payload.decode(), parse_constant=int)
        except UnicodeDecodeError:
            return "not_utf8"
        except ValueError:
            return "not_json" if payload else "empty"
        return None if isinstance(parsed, dict) else "not_object"

    valid_payload = (
        rb'{"reading_id": "a\"\u00e9", "x": [1.5e3, {"y": null}], "anomaly": true}'
    )
    payloads = corrupted_copies(valid_payload)
    rejected = codec.rejections(codec.decode_messages(messages(spark, payloads)))
    expected = [
        (offset, reason)
        for offset, reason in enumerate(map(get_rejection_reason, payloads))
        if reason
    ]
    assert tuples(rejected, "message_offset", "reason") == expected


def test_live_device_message_is_decoded_in_sender_time_zone(spark):
    payload = {
        "timestamp": "2024-03-01 10:00:00",
        "container_id": "A",
        "commodity_type": "Dairy",
        "temperature_c": "2.0",
        "humidity_pct": 80,
        "gps_lat": 0,
        "reading_id": 123456,
        "anomaly": 1,
    }
    decoded = codec.decode_readings(messages(spark, [payload]), sender_zone="+02:00")
    assert records(decoded) == [
        reading(hours=8, gps_lon=None, reading_id="123456", anomaly=True)
    ]


def test_unconvertible_values_and_unknown_keys_yield_nulls(spark):
    payload = {
        "timestamp": 1709287200,
        "container_id": {"id": "A"},
        "commodity_type": ["Dairy"],
        "temperature_c": "ERR",
        "humidity_pct": True,
        "GPS_LAT": 1,
        "nested": {"gps_lon": 1},
        "anomaly": "maybe",
    }
    assert records(codec.decode_readings(messages(spark, [payload]))) == [NULL_READING]


def test_encoded_readings_are_standard_json_and_round_trip(spark):
    readings = table(spark, [*SERIALIZATION_EDGE_CASES, reading("")])
    encoded = codec.encode_readings(readings)
    for (text,) in encoded.collect():
        parsed = json.loads(text, parse_constant=int)
        assert list(parsed) == schemas.READINGS.names
        assert parsed["timestamp"] is None or parsed["timestamp"].endswith("+00:00")
    payloads = encoded.select(F.col("value").cast("binary").alias("payload"))
    assert_same_rows(codec.decode_readings(payloads), readings)


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    payloads = [
        rb'{"anomaly": "1", "anomaly": null, "a\"b": "{x}", "": {"k": 1, "k": 2}}',
        b'{"anomaly": 1e999, "Anomaly": [true]}',
    ]
    drift = message_schema_drift(messages(spark, payloads)).where(
        "json_type != 'missing'"
    )
    assert tuples(drift, "field", "json_type", "expected", "share") == [
        ("", "object", False, 0.5),
        ("Anomaly", "array", False, 0.5),
        ('a"b', "string", False, 0.5),
        ("anomaly", "null", True, 0.5),
        ("anomaly", "number", True, 0.5),
    ]


def test_large_messages_are_handled_without_truncation_or_failure(spark):
    large_reading = reading("{" + '"\\' * 200_000)
    messages_df = messages(
        spark, [large_reading, b"[" * 100_000, {"gps_lat": "9" * 100_000 + "x"}]
    )
    assert_same_rows(codec.decode_readings(messages_df), [large_reading, NULL_READING])
    drift = message_schema_drift(messages_df).where("field = 'container_id'")
    assert tuples(drift, "json_type") == [("missing",), ("string",)]


def test_topic_options_are_passed_through_and_omitted_from_repr():
    # Dummy password for this test only.
    topic = Topic("broker:9092", options={"kafka.ssl.key.password": "made-up"})
    common = {"kafka.bootstrap.servers": "broker:9092", **topic.options}
    subscription = {"subscribe": "sensor_data", "startingOffsets": "earliest"}
    limits = {"maxRecordsPerPartition": "500000", "maxOffsetsPerTrigger": "20000000"}
    assert topic.source_options() == {**common, **subscription, **limits}
    assert topic.sink_options() == {**common, "topic": "sensor_data"}
    assert "made-up" not in repr(topic)


def test_kafka_connector_receives_topic_options_and_unkeyed_json(spark, monkeypatch):
    topic, calls = Topic("broker:9092"), []
    schema = "value binary, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame([(b"{}", 3, 7, at(1))], schema)

    def make_connector_stub(df=None):
        stub = Mock()
        stub.mode.return_value = stub.format.return_value = (
            stub.options.return_value
        ) = stub
        stub.load.return_value = kafka_df
        calls.append((df, stub))
        return stub

    messages_df = read_topic(SimpleNamespace(readStream=make_connector_stub()), topic)
    with monkeypatch.context() as patch:
        for name in ("write", "writeStream"):
            patch.setattr(type(kafka_df), name, property(make_connector_stub))
        write_topic(table(spark, [reading()]), topic)
        topic_writer(table(spark, [reading()]), topic)
    (_, source), *sinks = calls
    assert records(messages_df) == [message(7, b"{}", 1, partition=3)]
    source.options.assert_called_once_with(**topic.source_options())
    sinks[0][1].save.assert_called_once_with()
    for df, sink in sinks:
        sink.options.assert_called_once_with(**topic.sink_options())
        assert_same_rows(codec.decode_readings(df.toDF("payload")), [reading()])
    assert [stub.format.call_args.args for _, stub in calls] == [("kafka",)] * 3


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = spark.createDataFrame([(None, b"{}", 3, 2**40, at(1))], schema)
    assert as_messages(kafka_df).schema == schemas.MESSAGES
    assert records(as_messages(kafka_df)) == [message(2**40, b"{}", 1, partition=3)]
