"""The network's opening hours, as a parameter of the cleaning step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class OpeningHours:
    """Inclusive slot-start bounds per kind of day, as zero-padded ``HH:mm:ss`` text."""

    weekday: tuple[str, str] = ("05:30:00", "23:30:00")
    saturday: tuple[str, str] = ("05:15:00", "23:30:00")
    sunday: tuple[str, str] = ("07:45:00", "22:30:00")
    slot_minutes: int = 15

    def contains(self, fecha: Column, desde: Column) -> Column:
        """True when ``desde`` lies within the bounds of ``fecha``'s weekday; NULL date or start fails."""
        # Bounds indexed by weekday (Monday first), so the date is looked at once.
        days = [self.weekday] * 5 + [self.saturday, self.sunday]
        pos = F.weekday(fecha) + 1
        lo = F.element_at(F.array(*[F.lit(d[0]) for d in days]), pos)
        hi = F.element_at(F.array(*[F.lit(d[1]) for d in days]), pos)
        return fecha.isNotNull() & desde.isNotNull() & F.coalesce(desde.between(lo, hi), F.lit(False))

    def expected_slots(self, fecha: Column) -> Column:
        """Number of slot starts that fall inside the day's opening hours."""

        def count(bounds: tuple[str, str]) -> int:
            lo, hi = (int(t[0:2]) * 60 + int(t[3:5]) for t in bounds)
            return (hi - lo) // self.slot_minutes + 1

        wd = F.weekday(fecha)
        return (
            F.when(wd < 5, count(self.weekday))
            .when(wd == 5, count(self.saturday))
            .otherwise(count(self.sunday))
            .cast("int")
        )


DEFAULT_HOURS = OpeningHours()
#: Every slot of every day.
ALWAYS = OpeningHours(*[("00:00:00", "23:59:59")] * 3)
