"""Source log positions (LSNs) as one 64-bit number.

A position arrives as a JSON integer, as decimal text, or as PostgreSQL's
``hi/lo`` hexadecimal text where the number is ``hi * 2^32 + lo``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions import json as J

_DECIMAL = "^[+-]?[0-9]+$"
_HI_LO = "^[0-9A-Fa-f]{1,8}/[0-9A-Fa-f]{1,8}$"
# A high half at or above this would not fit a signed 64-bit number.
_HI_LIMIT = 0x80000000


def hex_pair_sql(text: str) -> str:
    """``'hi/lo'`` hex text as ``hi * 2^32 + lo``; NULL when malformed or out of range."""
    high, low = (f"try_cast(conv(split_part({text}, '/', {part}), 16, 10) AS BIGINT)" for part in (1, 2))
    return f"CASE WHEN {text} RLIKE '{_HI_LO}' AND {high} < {_HI_LIMIT} THEN shiftleft({high}, 32) + {low} END"


def hex_pair_to_long(column: str) -> Column:
    """The named column of ``'hi/lo'`` hex text as numbers; NULL when malformed or out of range."""
    return F.expr(hex_pair_sql(f"`{column}`"))


def position(name: str) -> str:
    """The number in a VARIANT log position, a member column with its kind (see ``with_members``).

    0 when it is absent or null, NULL when it is malformed: floats, booleans, other
    text and values beyond 64 bits.
    """
    text = J.trimmed(J.as_string(name))
    return f"""CASE coalesce(`{J.kind_column(name)}`, '{J.NULL}')
        WHEN '{J.NULL}' THEN 0L
        WHEN '{J.INTEGER}' THEN try_variant_get(`{name}`, '$', 'bigint')
        WHEN '{J.STRING}' THEN CASE
            WHEN {text} RLIKE '{_DECIMAL}' THEN try_cast({text} AS BIGINT) ELSE {hex_pair_sql(text)} END
        END"""
