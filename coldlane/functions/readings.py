"""Key columns, sort order and validation predicates for readings."""

from pyspark.sql import Column

from coldlane.functions.numeric import Value, all_not_null, column, is_finite
from coldlane.schemas import READINGS

# Live devices generate short reading ids that collide, so a composite key is required.
KEY_COLUMNS = ("container_id", "timestamp", "reading_id")

VALUE_COLUMNS = tuple(name for name in READINGS.names if name not in KEY_COLUMNS)

# A total order over a container's distinct readings, so timestamp ties are broken
# deterministically. Nulls sort first.
READING_ORDER = ("timestamp", "reading_id", *VALUE_COLUMNS)

ALERT_THRESHOLD_C = 6.0


def is_humidity(percent: Value) -> Column:
    """Return true for values in [0, 100]; false for NaN, null for null."""
    return column(percent).between(0, 100)


def is_valid_reading() -> Column:
    """Return true if the spoilage model can use a reading. Position and reading id are optional."""
    return (
        all_not_null("container_id", "timestamp")
        & is_finite("temperature_c")
        & is_humidity("humidity_pct")
    )


def is_alert(temperature: Value, threshold: float = ALERT_THRESHOLD_C) -> Column:
    """Return true above the fleet-wide threshold. NaN compares greater than any number."""
    return column(temperature) > threshold
