"""A small synthetic fleet dataset with a high rate of edge cases.

Timestamps fall on half hours and values on half degrees, so ties and boundary values are common.
One container is a hot key, one has a constant timestamp, one row has hundreds of duplicates, and
vessels sit on the antimeridian and at the pole. Malformed messages and files are also synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from coldlane import schemas
from tests.builders import (
    DAIRY,
    INFINITY,
    NAN,
    as_json,
    at,
    load,
    market,
    message,
    reading,
    row,
)

PROFILES = [
    {**DAIRY, "base_shelf_life_hours": 307},
    row(schemas.PROFILES, 'Nuts, "raw"', 2, 6, 60, 80, 211, 0.11, 0.013),
    row(schemas.PROFILES, "Crème", 0, 3, 70, 90, 0, 0.3, 0.01),
    row(schemas.PROFILES, "Yeast", 1, 5, 70, 90, 401, None, 0.01),
    row(schemas.PROFILES, "Never shipped", 1, 5, 70, 90, None, 0.1, None),
]
CARGO = (
    ["Dairy"] * 4
    + ['Nuts, "raw"'] * 3
    + ["Crème", "Yeast", "Mango", " dairy", "Crème", ""]
)
BERTHS = [(0.0, 0.0), (-10.0, 179.9), (89.9, 10.0), (10.0, 20.0)]


def _trip(
    rng: random.Random, container: str, count: int, gap_hours: list[float]
) -> list[dict]:
    hours = rng.choice([0, 0, 30])
    temperature = 3.0
    humidity = 80.0
    (lat, lon), commodity = rng.choice(BERTHS), rng.choice(CARGO[:7])
    rows = []
    for _ in range(count):
        hours += rng.choice(gap_hours)
        if rng.random() < 0.4:
            temperature = rng.choice([-1, 0.5, 1, 2.5, 4, 4.5, 6, 6.5, 9, 11.5])
            humidity = rng.choice([0, 65, 70, 80, 80, 85, 100])
        if rng.random() < 0.02:
            commodity = rng.choice(CARGO)
        shifted_lon = lon + rng.choice([0, 0.1, 0.15, 0.3, 0.45])
        rows.append(
            reading(
                container,
                hours,
                temperature,
                humidity,
                commodity_type=commodity,
                gps_lat=min(90.0, lat + rng.choice([0, 0.1, -0.17])),
                gps_lon=shifted_lon - 360 if shifted_lon > 180 else shifted_lon,
                reading_id=str(rng.randrange(900)),
                anomaly=rng.random() < 0.15,
            )
        )
    return rows


def _corrupt_rows(rng: random.Random, rows: list[dict]) -> list[dict]:
    faults = [
        *((name, None) for name in schemas.READINGS.names),
        *(("temperature_c", value) for value in (NAN, INFINITY, -99.5)),
        *(("humidity_pct", value) for value in (NAN, -1, 100.5)),
        ("gps_lat", 95.0),
        ("gps_lon", -200.0),
        ("container_id", ""),
        ("container_id", "TEST0000001\n"),
        ("reading_id", ""),
    ]
    corrupted = [
        record | dict([rng.choice(faults)]) if rng.random() < 0.15 else record
        for record in rows
    ]
    return corrupted + rng.sample(corrupted, len(rows) // 10)


def _is_serializable(record: dict) -> bool:
    """Return whether a reading can be written as strict JSON and as a single line of CSV."""
    return all(
        math.isfinite(value) if isinstance(value, float) else "\n" not in str(value)
        for value in record.values()
    )


def _messages(rng: random.Random, readings: list[dict]) -> list[dict]:
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        b'{"timestamp": "20',
        b"[{}]",
        b"null",
        b"7",
        b"{} {}",
    ]
    payloads = []
    for record in readings:
        if record["timestamp"] and rng.random() < 0.2:
            local_time = record["timestamp"].strftime("%Y-%m-%d %H:%M:%S")
            record = {
                **record,
                "timestamp": local_time,
                "reading_id": 123,
                "anomaly": 1,
            }
            record["extra"] = {"gps_lon": [record.pop("gps_lon")]}
        payloads.append(record)
    return [
        message(3 * offset, payload, rng.randrange(600) / 2, rng.randrange(2))
        for offset, payload in enumerate(payloads + malformed + [b"{}"])
    ]


def _csv(columns: list[str], rows: list[dict], line_terminator: str) -> str:
    buffer = io.StringIO()
    lines = [
        [
            value.isoformat() if isinstance(value, datetime) else value
            for value in record.values()
        ]
        for record in rows
    ]
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [columns, *lines, [], ["too few"]]
    )
    return buffer.getvalue()


def _export_files(rng: random.Random, readings: list[dict]) -> list[dict]:
    def sample_readings() -> list[dict]:
        return [
            {**record, "humidity_pct": rng.choice([70, 71])}
            for record in rng.sample(readings, 80)
        ]

    contents = {
        "a.csv": _csv(schemas.READINGS.names, sample_readings(), "\r\n"),
        "b.csv": "\N{BYTE ORDER MARK}"
        + _csv(schemas.READINGS.names, sample_readings(), "\n"),
        "empty.csv": "",
        "c.json": "[\n" + ",\n".join(map(as_json, sample_readings())) + "\n]",
        "cut.json": "[" + ",".join(map(as_json, sample_readings())),
        "none.json": "[]",
        "d.jsonl": "\n".join([*map(as_json, sample_readings()), "", '{"cut', "[1]"]),
        "notes.txt": as_json(readings[0]),
    }
    return [
        row(schemas.EXPORT_FILES, name, at(index % 2), content)
        for index, (name, content) in enumerate(contents.items())
    ]


def _markets(rng: random.Random) -> list[dict]:
    markets = [
        market(
            f"M{index}",
            lon + 1.3 * index,
            rng.uniform(9, 14),
            47.3,
            commodity,
            lat - 0.7,
        )
        for commodity in ("Dairy", 'Nuts, "raw"', "Crème")
        for index, (lat, lon) in enumerate(BERTHS * 2)
    ]
    tied_markets = [{**record, "market_id": "Twin"} for record in markets[:3]]
    markets_with_nulls = [
        {**rng.choice(markets), name: None} for name in schemas.MARKETS.names
    ]
    return (
        markets
        + markets[:2]
        + tied_markets
        + markets_with_nulls
        + [market("Still", 1, 999, speed=0)]
    )


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    containers = [f"TEST{number:07}" for number in range(14)]
    gap_hours = [0, 0.5, 1, 1, 1, 4, 6, 6.5]
    clean = [
        *_trip(rng, "FLOOD", 600, [0, 0.25, 0.5]),
        *_trip(rng, "NO CLOCK", 120, [0]),
        *(record for name in containers for record in _trip(rng, name, 70, gap_hours)),
    ]
    readings = _corrupt_rows(rng, clean)
    delay = timedelta(hours=9)
    new_readings = [
        {**record, "timestamp": record["timestamp"] + delay} for record in clean[::9]
    ]
    new_readings += [reading("NEW", hours) for hours in (5, 7)]
    serializable = [
        record for record in readings[::4] + new_readings if _is_serializable(record)
    ]
    corrected = [{**record, "temperature_c": 3.5} for record in readings[:40]]
    origins = ["M0", "M1", "M3", "Twin", "Nowhere", None]
    quantities = [0, 37, 101, 977]
    loads = [
        load(name, rng.choice(origins), rng.choice(quantities))
        for name in containers * 2
    ]
    prices = [
        ("Dairy", 2.5),
        ("Dairy", 2.5),
        ("Dairy", 3.0),
        ("Yeast", None),
        (None, 1.0),
    ]
    quotes = [
        ("B", "Dairy", 9),
        ("A", "Dairy", 9),
        (None, "Dairy", 99),
        ("C", "Dairy", NAN),
    ]
    tables = {
        "raw_sensor_data": readings + [clean[300]] * 400,
        "raw_sensor_data_live": readings[::2] + corrected + new_readings,
        "sensor_messages": _messages(rng, serializable + serializable[:30]),
        "export_files": _export_files(rng, serializable),
        "container_metadata": [
            *(record for record in loads if record["container_id"] != containers[0]),
            *[load("FLOOD", "M1")] * 120,
            *(load(name, "M2", None) for name in ("FLOOD", "NO CLOCK", "SILENT", None)),
            load("NEW"),
        ],
        "cargo_inspections": [
            row(
                schemas.INSPECTIONS,
                index,
                name,
                at(0),
                rng.choice([0, 20, 55, 100, 999, None]),
            )
            for index, name in enumerate(containers * 3 + [None])
        ],
        "spoilage_reference": PROFILES,
        "market_price_data": _markets(rng),
        "commodity_prices": [
            row(schemas.COMMODITY_PRICES, *values) for values in prices
        ],
        "city_prices": [
            row(schemas.CITY_PRICES, *values) for values in quotes + [("A", "Mango", 4)]
        ],
        "shipping_lanes": [
            row(schemas.LANES, "Equator", 0, 10, 0, 20.15),
            row(schemas.LANES, "Wide", -60, 90, 0.1, 180),
            row(schemas.LANES, "Past the line", -20, -10, -180, -170),
        ],
    }
    updated_markets = [
        record for record in _markets(rng)[2:] if record["commodity_type"] != "Crème"
    ]
    updated_markets.append(market("M9", 5, 20.3, commodity="Yeast"))
    price_snapshots = {
        "market_price_data": updated_markets,
        "commodity_prices": tables["commodity_prices"],
    }
    tables["price_files"] = [
        row(schemas.PRICE_FILES, f"{name}.csv", _csv(list(rows[0]), rows, "\n"))
        for name, rows in price_snapshots.items()
    ]
    return tables
