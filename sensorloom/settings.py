"""Site defaults and job settings."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from enum import Enum

MAIN_NETWORK = 4100

# GUID of the weather station at the sensor site.
SITE_STATION = "5E1F0C7A9B3D4E26A8C4D07B61F3E952"

WEATHER_METRICS = (
    "temperature",
    "humidity",
    "pressure",
    "rainfall",
    "wind_speed",
    "wind_direction",
    "solar",
)

# Delimiters that the sensor vendor uses between the measurands of a message.
DELIMITERS = ("%2c", "|", "%7c")

# Maps each of the five packed (delimited) message columns to its name after splitting.
PACKED_COLUMNS = {
    "raw_data": "raw_data",
    "data_value": "data_value",
    "data_type": "data_type",
    "plot_values": "plot_value",
    "plot_labels": "plot_label",
}

# Maximum length, in characters, of each unpacked column in the star store.
MAX_COLUMN_LENGTHS = {
    "raw_data": 10,
    "data_value": 10,
    "data_type": 20,
    "plot_value": 10,
    "plot_label": 20,
}

# Name prefixes of the sensor types whose raw data has a spurious trailing value.
TRAILING_VALUE_PREFIXES = ("Air Quality", "Air Velocity", "CO2", "Light")

# Packed labels that identify a particle sensor. The vendor mis-encodes the micro sign as "?".
PARTICLE_LABELS = ("?g/m^3|PM1|PM2.5|PM10",)


class RepairOrder(Enum):
    """Which vendor data repairs run, and in what order. The order affects the result."""

    STRIP_FIRST = "strip-first"
    AIR_QUALITY_FIRST = "air-quality-first"
    NONE = "none"


@dataclass(frozen=True)
class MessageSettings:
    """Settings for filtering, repairing and storing packed messages.

    ``network_id=None`` disables the network filter. ``truncate=False`` stores full strings instead
    of truncating them to ``MAX_COLUMN_LENGTHS``.
    """

    network_id: int | None = MAIN_NETWORK
    repair_order: RepairOrder = RepairOrder.STRIP_FIRST
    name_prefixes: tuple[str, ...] = TRAILING_VALUE_PREFIXES
    particle_labels: tuple[str, ...] = PARTICLE_LABELS
    delimiters: tuple[str, ...] = DELIMITERS
    truncate: bool = True


# Store loads and per-sensor exports apply the two repairs in opposite orders.
LOAD_SETTINGS = MessageSettings(repair_order=RepairOrder.STRIP_FIRST)
EXPORT_SETTINGS = MessageSettings(repair_order=RepairOrder.AIR_QUALITY_FIRST)


@dataclass(frozen=True)
class DayRange:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive); None means unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.is_closed and self.end < self.start:
            raise ValueError(
                f"day range ends ({self.end}) before it starts ({self.start})"
            )

    @property
    def is_closed(self) -> bool:
        """Whether both bounds are set."""
        return self.start is not None and self.end is not None


ALL_DAYS = DayRange()
