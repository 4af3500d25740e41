"""Builders for small synthetic test rows and tables."""

import json
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldlane import schemas
from coldlane.sources.dataset import TABLES

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
NAN, INFINITY = float("nan"), float("inf")


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after `START`."""
    return START + timedelta(hours=hours)


def reading(
    container="A", hours=0.0, temperature=2.0, humidity=80.0, **overrides
) -> dict:
    """Build a reading that defaults to valid, in-range values for dairy."""
    return {
        "timestamp": at(hours),
        "container_id": container,
        "commodity_type": "Dairy",
        "temperature_c": temperature,
        "humidity_pct": humidity,
        "gps_lat": 0.0,
        "gps_lon": 0.0,
        "reading_id": f"{container}-{hours}",
        "anomaly": False,
        **overrides,
    }


NULL_READING = dict.fromkeys(schemas.READINGS.names)

SERIALIZATION_EDGE_CASES = [
    reading(
        timestamp=at(1) + timedelta(microseconds=1), temperature=0.1 + 0.2, gps_lat=1e-9
    ),
    reading(' a, "b" ', commodity_type="line\nbreak\r\nand\rreturn", reading_id="#\\"),
    reading(
        "Crème 🧀", temperature=NAN, humidity=INFINITY, gps_lat=-INFINITY, anomaly=True
    ),
    reading("[1]", commodity_type='{"a": 1}', reading_id="null"),
    reading('"', commodity_type=" ", reading_id='""'),
    NULL_READING,
    NULL_READING,
]


def row(schema: StructType, *values) -> dict:
    return dict(zip(schema.names, values, strict=True))


DAIRY = row(schemas.PROFILES, "Dairy", 1, 4, 70, 85, 100, 0.25, 0.05)


def market(name, lon, price, speed=50, commodity="Dairy", lat=0) -> dict:
    return row(
        schemas.MARKETS,
        name,
        f"Market {name}",
        commodity,
        price,
        speed,
        0.001,
        lat,
        lon,
    )


def load(container, origin=None, quantity=100) -> dict:
    return row(schemas.CONTAINER_METADATA, container, quantity, origin)


def as_json(values: dict) -> str:
    return json.dumps(values, default=datetime.isoformat)


def message(
    offset: int, content: dict | bytes | None, arrival_hours=0.0, partition=0
) -> dict:
    payload = as_json(content).encode() if isinstance(content, dict) else content
    return row(schemas.MESSAGES, offset, partition, at(arrival_hours), payload)


def corrupted_copies(valid_json: bytes) -> list[bytes]:
    """Return fuzzed copies of a JSON payload with bytes randomly inserted, replaced or deleted."""
    rng = random.Random(4)
    payloads = []
    for _ in range(5000):
        start = rng.randrange(len(valid_json) + 1)
        noise = bytes(
            rng.choices(b"{}[]\",:\\ \n\t0-.e/'\x00\xc3\xa9", k=rng.randrange(3))
        )
        payloads.append(
            valid_json[:start] + noise + valid_json[start + rng.choice([0, 1, 2, 99]) :]
        )
    return payloads


def _to_arrow(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def table(spark: SparkSession, rows: list[dict], schema=schemas.READINGS) -> DataFrame:
    return spark.createDataFrame(_to_arrow(rows, schema), schema)


def write_parquet(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(_to_arrow(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to `folder`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)
