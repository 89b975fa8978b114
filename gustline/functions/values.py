"""Column functions that turn raw measure text and floats into clean numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, NULL included, passes unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def parse_number(text: Column | str, digits: int = 2) -> Column:
    """Parse measure text into a double rounded half away from zero.

    The text is trimmed first. NULL, empty text, ``[]``, ``NaN`` in any case and anything
    that is not a plain decimal number give NULL. Rounding happens on the exact decimal
    value of the text, so ``2.675`` becomes ``2.68``.
    """
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    exact = t.try_cast("decimal(38,12)")
    return F.when(t.rlike(DECIMAL_TEXT), F.round(exact, digits).cast("double"))


def floor_at_zero(c: Column) -> Column:
    """Negative values become 0; NULL stays NULL (unlike ``greatest``, which skips NULL)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def clip(c: Column, lower: Column | float | None, upper: Column | float | None) -> Column:
    """Clip to [lower, upper]; a NULL bound means no bound on that side, NULL input stays NULL."""
    out = c
    if lower is not None:
        lo = lower if isinstance(lower, Column) else F.lit(float(lower))
        out = F.when(lo.isNotNull() & (out < lo), lo).otherwise(out)
    if upper is not None:
        hi = upper if isinstance(upper, Column) else F.lit(float(upper))
        out = F.when(hi.isNotNull() & (out > hi), hi).otherwise(out)
    return out


def round_half_up(c: Column, digits: int) -> Column:
    """Round half away from zero on the value's 12-decimal form, the same on every engine.

    Rounding a double directly depends on its binary expansion (6.405 is stored as
    6.40499...); going through ``decimal(38, 12)`` first makes ties round as written.
    """
    return F.round(c.cast("decimal(38,12)"), digits).cast("double")
