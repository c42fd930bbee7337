"""Casts and text cleaning used when raw text becomes typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for an empty or whitespace-only string (spaces, tabs, line breaks)."""
    return ~_col(c).rlike(r"\S")


def blank_to_null(c) -> Column:
    """Empty or whitespace-only strings become NULL; other strings stay untrimmed."""
    x = _col(c)
    return F.when(x.rlike(r"\S"), x)


def int_or_null(c) -> Column:
    """Text to ``int``; empty text and text that is not an integer give NULL."""
    return _col(c).try_cast("int")


def parse_int_strict(c, what: str = "value") -> Column:
    """Text to ``int``; empty text gives NULL and any other non-integer raises."""
    x = _col(c)
    parsed = x.try_cast("int")
    return (
        F.when(x == F.lit(""), F.lit(None).cast("int"))
        .when(parsed.isNull() & x.isNotNull(), F.raise_error(F.concat(F.lit(f"not an integer {what}: "), x)).cast("int"))
        .otherwise(parsed)
    )


def decimal_number(c) -> Column:
    """Decimal text to ``double``; any other text gives NULL, also what a cast would take, such as ``NaN`` or ``5d``."""
    x = _col(c)
    return F.when(x.rlike(r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"), x.try_cast("double"))


def parse_float_strict(c, what: str = "value") -> Column:
    """Text to a 32-bit ``float``; empty text gives NULL and any other non-number raises."""
    x = _col(c)
    parsed = decimal_number(x)
    return (
        F.when(x == F.lit(""), F.lit(None).cast("float"))
        .when(parsed.isNull() & x.isNotNull(), F.raise_error(F.concat(F.lit(f"not a number {what}: "), x)).cast("float"))
        .otherwise(parsed.cast("float"))
    )


def to_float32(c) -> Column:
    """Nearest 32-bit float."""
    return _col(c).cast("float")


def round_half_away(c) -> Column:
    """Round a number to a whole number, half away from zero, as ``decimal(18,0)``.

    ``round`` on a double rounds its shortest decimal form half-up, so ``2.5``
    gives 3 and ``-2.5`` gives -3.
    """
    return F.round(_col(c), 0).cast("decimal(18,0)")


def text_round_half_away(c) -> Column:
    """Round numeric text to a whole number, half away from zero, as ``decimal(18,0)``.

    The text is read as an exact decimal first, so no binary rounding happens
    before the whole-number rounding.  Non-numeric text gives NULL.
    """
    return F.round(_col(c).try_cast("decimal(38,12)"), 0).cast("decimal(18,0)")
