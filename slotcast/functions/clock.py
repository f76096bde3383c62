"""Time of day: parse ``"H:M"`` text into hour, minute and 15-minute slot."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_MINUTES = 15
SLOTS_PER_DAY = 96
_TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2})\z"


def parse_clock(col: Column | str) -> Column:
    """Struct(hour, minute, slot); all NULL unless the text is ``H:M`` in range.

    One or two ASCII digits each side of a colon and nothing else; hour 0-23, minute 0-59.
    One pattern test per row; the numbers are then plain substrings cast to int.
    """
    text = F.col(col) if isinstance(col, str) else col
    shaped = F.coalesce(text.rlike(_TIME_PATTERN), F.lit(False))
    hour = F.when(shaped, F.substring_index(text, ":", 1).cast("int"))
    minute = F.when(shaped, F.substring_index(text, ":", -1).cast("int"))
    ok = shaped & (hour <= 23) & (minute <= 59)
    return F.struct(
        F.when(ok, hour).alias("hour"),
        F.when(ok, minute).alias("minute"),
        F.when(ok, hour * (60 // SLOT_MINUTES) + (minute / F.lit(SLOT_MINUTES)).cast("int")).alias("slot"),
    )


def cyclic(value: Column, period: float, name: str) -> list[Column]:
    """``sin`` and ``cos`` of ``2πx/period`` as ``{name}_sin`` and ``{name}_cos``."""
    angle = value.cast("double") * F.lit(2 * math.pi / period)
    return [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]
