"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = DoubleType()
INTEGER = LongType()
FLAG = BooleanType()
INSTANT = TimestampType()
DATE = DateType()
BYTES = BinaryType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = schema(
    timestamp=INSTANT,
    container_id=TEXT,
    commodity_type=TEXT,
    temperature_c=NUMBER,
    humidity_pct=NUMBER,
    gps_lat=NUMBER,
    gps_lon=NUMBER,
    reading_id=TEXT,
    anomaly=FLAG,
)

MESSAGES = schema(
    message_offset=INTEGER, topic_partition=INTEGER, arrived_at=INSTANT, payload=BYTES
)

EXPORT_FILES = schema(file_name=TEXT, modified_at=INSTANT, content=TEXT)

PRICE_FILES = schema(file_name=TEXT, content=TEXT)

CONTAINER_METADATA = schema(
    container_id=TEXT, quantity_units=INTEGER, origin_market_id=TEXT
)

INSPECTIONS = schema(
    inspection_id=INTEGER, container_id=TEXT, inspected_at=INSTANT, spoiled_pct=NUMBER
)

PROFILES = schema(
    commodity_type=TEXT,
    ideal_temp_min_c=NUMBER,
    ideal_temp_max_c=NUMBER,
    ideal_humidity_min_pct=NUMBER,
    ideal_humidity_max_pct=NUMBER,
    base_shelf_life_hours=NUMBER,
    temp_spoilage_rate_per_degree=NUMBER,
    humidity_spoilage_rate_per_pct=NUMBER,
)

MARKETS = schema(
    market_id=TEXT,
    market_name=TEXT,
    commodity_type=TEXT,
    price_per_unit=NUMBER,
    avg_transport_speed_kmh=NUMBER,
    transport_cost_per_unit_per_km=NUMBER,
    gps_lat=NUMBER,
    gps_lon=NUMBER,
)

COMMODITY_PRICES = schema(commodity_type=TEXT, price_per_kg=NUMBER)

CITY_PRICES = schema(city=TEXT, commodity=TEXT, price=NUMBER)

LANES = schema(
    lane=TEXT, lat_min=NUMBER, lat_max=NUMBER, lon_min=NUMBER, lon_max=NUMBER
)
