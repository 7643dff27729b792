"""OpenTelemetry log severities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.columns import ColumnOrName, to_column, lookup

# Lowest severity number in each band. Each band spans four numbers.
SEVERITY_BANDS = {
    "TRACE": 1,
    "DEBUG": 5,
    "INFO": 9,
    "WARN": 13,
    "ERROR": 17,
    "FATAL": 21,
}
BAND_WIDTH = 4
ERROR_SEVERITY = SEVERITY_BANDS["ERROR"]

# Maps application log levels to severity bands.
LOGGER_LEVELS = {
    "verbose": "TRACE",
    "debug": "DEBUG",
    "log": "INFO",
    "warn": "WARN",
    "error": "ERROR",
    "fatal": "FATAL",
}


def is_error(
    severity: ColumnOrName = "severity_number", threshold: int = ERROR_SEVERITY
) -> Column:
    """Check whether the severity is at least `threshold`, with no upper bound. Return null for a null severity."""
    return to_column(severity) >= threshold


def severity_band(severity: ColumnOrName) -> Column:
    """Return the band name for a severity number, or UNSPECIFIED if it is null or out of range."""
    band_start = to_column(severity) - F.pmod(
        to_column(severity).cast("bigint") - 1, F.lit(BAND_WIDTH)
    )
    return F.coalesce(
        lookup(band_start, {start: band for band, start in SEVERITY_BANDS.items()}),
        F.lit("UNSPECIFIED"),
    )


def map_severity(level: ColumnOrName) -> dict[str, Column]:
    """Map a log level to `severity_text` and `severity_number` columns. Unknown levels default to INFO."""
    severity_text = F.coalesce(lookup(level, LOGGER_LEVELS), F.lit("INFO"))
    return {
        "severity_text": severity_text,
        "severity_number": lookup(severity_text, SEVERITY_BANDS),
    }
