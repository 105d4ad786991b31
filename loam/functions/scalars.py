"""Small Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.  NaN is treated as a missing value throughout: sensors and feeds
produce NaN for failed samples, and in Spark ``NaN > x`` is true and casting
NaN to an integer fails, so values are cleaned before comparison or casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: ColumnOrName, n: int) -> Column:
    """Integer floor division of a BIGINT by a positive constant, exact for |c| < 2**53."""
    c = col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("bigint")


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def trunc_int(c: ColumnOrName) -> Column:
    """Truncate a double toward zero to a BIGINT; NULL for NULL, NaN or out of range."""
    return nan_to_null(c).try_cast("bigint")


def round_even(c: ColumnOrName) -> Column:
    """Round a double to an integer with ties to even, as a BIGINT."""
    return F.bround(nan_to_null(c), 0).try_cast("bigint")


def is_above(c: ColumnOrName, threshold: ColumnOrName | float) -> Column:
    """Strictly above the threshold; false for NULL and NaN (never NULL)."""
    c = col(c)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.coalesce((c > t) & ~F.isnan(c), F.lit(False))


def quantize(c: ColumnOrName) -> Column:
    """Five-level alert scale: 1, 0.5, 0, -0.5 or -1; NULL for NULL or NaN."""
    v = nan_to_null(c)
    return (
        F.when(v > 0.5, F.lit(1.0))
        .when(v > 0, F.lit(0.5))
        .when(v > -0.5, F.lit(0.0))
        .when(v > -1, F.lit(-0.5))
        .when(v.isNotNull(), F.lit(-1.0))
    )


def alert_value(c: ColumnOrName) -> Column:
    """The quantized level for positive values, otherwise NULL."""
    v = nan_to_null(c)
    return F.when(v > 0, quantize(v))


def client_ip(forwarded_for: ColumnOrName, remote_addr: ColumnOrName) -> Column:
    """The proxy header's first entry (untrimmed), else the peer address."""
    h = col(forwarded_for)
    return F.when(h.isNotNull() & (F.length(h) > 0), F.substring_index(h, ",", 1)).otherwise(col(remote_addr))


def clamp(c: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName) -> Column:
    return F.least(col(hi), F.greatest(col(lo), col(c)))


def round_half_away(c: ColumnOrName, places: int = 2) -> Column:
    """Round to ``places`` decimals with halves going away from zero.

    Spark rounds a double through its shortest decimal text with HALF_UP.
    That equals rounding the stored binary value except for a double whose
    shortest text ends in 5 one place past ``places`` without being a binary
    half (such as 1.005); values with at most ``places`` decimals, and binary
    fractions such as multiples of 1/64, are unaffected.
    """
    return F.round(col(c), places)


def clamp_threshold(c: ColumnOrName, lo: ColumnOrName, hi: ColumnOrName, places: int = 2) -> Column:
    """A dragged threshold limited to the chart range and rounded, exact halves of the stored value away from zero."""
    value = clamp(c, lo, hi)
    return round_stored_value(value) if places == 2 else round_half_away(value, places)


def round_stored_value(value: Column) -> Column:
    """Round to two decimals by the binary value itself, so that 1.005, stored a little lower, gives 1.0.

    The value is split into a multiple of 1/1024 and a rest; 100 times either
    part is exact, and so is the comparison with a half.
    """
    size = F.abs(value)
    coarse = F.floor(size * 1024) / F.lit(1024.0)
    cents = F.floor(coarse * 100)
    up = (size - coarse) * 100 >= F.lit(0.5) - (coarse * 100 - cents)
    exact = F.signum(value) * (cents + up.cast("int")) / F.lit(100.0)
    return F.when(size < float(1 << 40), exact).otherwise(F.round(value, 2))


def was_watered(count: ColumnOrName) -> Column:
    """A missing event count means none; true when positive."""
    return F.coalesce(col(count), F.lit(0)) > 0


def json_row(*cols: ColumnOrName) -> Column:
    """A row as JSON object text, NULL members written as ``null``, no white space."""
    return F.to_json(F.struct(*[col(c) for c in cols]), {"ignoreNullFields": "false"})


def json_value(text: ColumnOrName) -> Column:
    """The JSON value that ``text`` is, as a variant; NULL if it isn't exactly one.

    The parser stops after the first value and would overlook what follows.  So
    the text is parsed as the only element of an array and as the only member of
    an object: no text but a single value fits into both.
    """
    t = col(text)
    element = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"value":'), t, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))
