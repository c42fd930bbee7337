"""Column functions (``Column -> Column``): time conversion, calendar parts, keys and casts.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from cadence.functions.time import (
    calendar_parts,
    epoch_ms_to_date,
    epoch_ms_to_second,
    epoch_ms_to_timestamp,
    truncate_to_second,
    weekday_monday0,
    weekday_sunday0,
)
from cadence.functions.keys import md5_key
from cadence.functions.casts import (
    blank_to_null,
    int_or_null,
    is_blank,
    parse_float_strict,
    parse_int_strict,
    round_half_away,
    text_round_half_away,
    to_float32,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "epoch_ms_to_date",
    "epoch_ms_to_second",
    "epoch_ms_to_timestamp",
    "int_or_null",
    "is_blank",
    "md5_key",
    "parse_float_strict",
    "parse_int_strict",
    "round_half_away",
    "text_round_half_away",
    "to_float32",
    "truncate_to_second",
    "weekday_monday0",
    "weekday_sunday0",
]
