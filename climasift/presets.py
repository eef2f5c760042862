"""Weather column definitions and default configuration for the three cleaning pipelines.

Every job takes its rules as an argument, so other datasets can be supported without code changes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from climasift.functions.numeric import Bounds

COORDINATES = ("longitude", "latitude")
MEASURES = (
    "max_temperature",
    "min_temperature",
    "precipitation",
    "wind",
    "relative_humidity",
)
FEATURES = (*COORDINATES, "elevation", *MEASURES)
NUMERIC_COLUMNS = (*FEATURES, "solar")

HUMIDITY = "relative_humidity"
TEMPERATURES = ("min_temperature", "max_temperature")

# Long-tailed features, which are modelled as ln(1 + x).
LOG_FEATURES = ("precipitation", "wind")

# Sentinel values that stations use for missing data: the most common code, and all known codes.
MISSING_CODE = (-9999,)
ALL_MISSING_CODES = (-9999, -999, -99)

# Physically valid ranges (inclusive); None means unbounded on that side.
PHYSICAL_BOUNDS: Mapping[str, Bounds] = {
    "longitude": (-180, 180),
    "latitude": (-90, 90),
    "max_temperature": (-50, 60),
    "min_temperature": (-50, 60),
    "precipitation": (0, None),
    "wind": (0, None),
    "relative_humidity": (0, 100),
}


@dataclass(frozen=True)
class ImputeRules:
    """Imputation pipeline settings: impute means to retain as many rows as possible, then trim outliers.

    ``order_key`` determines which row is retained during deduplication. It and the ``lineage``
    columns are provenance metadata, so they are excluded from duplicate matching and imputation.
    If ``rank_error`` is not set, trimming uses exact percentiles.
    """

    measures: tuple[str, ...] = MEASURES
    numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS
    missing_codes: tuple[float, ...] = MISSING_CODE
    ordered_pair: tuple[str, str] = TEMPERATURES
    midpoint_column: str = "avg_temp"
    trim_range: tuple[float, float] = (0.01, 0.99)
    rank_error: float | None = None
    order_key: str = "row_id"
    lineage: tuple[str, ...] = ("source_file",)


@dataclass(frozen=True)
class ClipRules:
    """Clipping pipeline settings: clip values to their bounds and normalize each file's humidity to 0..1."""

    features: tuple[str, ...] = FEATURES
    missing_codes: tuple[float, ...] = ALL_MISSING_CODES
    percent_column: str = HUMIDITY
    bounds: Mapping[str, Bounds] = field(
        default_factory=lambda: {
            name: limits for name, limits in PHYSICAL_BOUNDS.items() if name != HUMIDITY
        }
    )
    log_columns: tuple[str, ...] = LOG_FEATURES


@dataclass(frozen=True)
class ZFilterRules:
    """Z-score filter settings: reject inverted temperatures, then statistical outliers."""

    features: tuple[str, ...] = FEATURES
    missing_codes: tuple[float, ...] = MISSING_CODE
    ordered_pair: tuple[str, str] = TEMPERATURES
    bounds: Mapping[str, Bounds] = field(default_factory=lambda: PHYSICAL_BOUNDS)
    log_columns: tuple[str, ...] = LOG_FEATURES
    std_floor: float = 1e-8
    z_limit: float = 5.0


IMPUTE = ImputeRules()
CLIP = ClipRules()
ZFILTER = ZFilterRules()
