"""Time-based partitioning for stores."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.functions.clock import DAY, MICROS_PER_SECOND, floor_div, utc_day
from signalyard.functions.columns import ColumnOrName


@dataclass(frozen=True)
class TimePartitioning:
    """Partitions by UTC `day` and, if `seconds` is less than a day, by a numbered `slot` of that length.

    Streams use short slots so that queries over recent data scan few files.
    """

    seconds: int = DAY

    def __post_init__(self) -> None:
        if DAY % self.seconds:
            raise ValueError(f"a day cannot be divided into slots of {self.seconds} s")

    @property
    def names(self) -> tuple[str, ...]:
        return ("day",) if self.seconds == DAY else ("day", "slot")

    @property
    def schema(self) -> str:
        return "day date" if self.seconds == DAY else "day date, slot int"

    def columns(self, ts: ColumnOrName) -> dict[str, Column]:
        """Derive the partition columns from a timestamp column."""
        slot = floor_div(
            F.pmod(F.unix_micros(ts), F.lit(DAY * MICROS_PER_SECOND)),
            self.seconds * MICROS_PER_SECOND,
        ).cast("int")
        return dict(zip(self.names, (utc_day(ts), slot), strict=False))

    def start_of(self, partition: str) -> datetime:
        values = dict(part.split("=") for part in partition.split("/"))
        midnight = datetime.fromisoformat(values["day"]).replace(tzinfo=UTC)
        return midnight + timedelta(seconds=int(values.get("slot", 0)) * self.seconds)

    def end_of(self, partition: str) -> datetime:
        return self.start_of(partition) + timedelta(seconds=self.seconds)


DAILY_PARTITIONING = TimePartitioning()
