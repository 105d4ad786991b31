"""Registry-framed Avro messages, decoded and encoded with built-in expressions.

A frame is byte 0 (``0x00``), a 4-byte big-endian schema id, then an Avro
binary body.  The fleet's bodies hold only doubles (8 bytes, little-endian
IEEE 754) and longs (zigzag variable-length integers), so both directions
are written with Spark's own hex, ``conv``, bit and arithmetic functions:
the work stays in the JVM, inside whole-stage code generation, with no
Python round trip and no extra library on the cluster.

The codec is applied as a chain of projections: every intermediate (the
hex text, the 8-byte words, the raw bits) is computed once as a column and
referred to by name, so the expression trees stay small even though many
fields are derived from the same bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER_BYTES = 5
DOUBLE_BYTES = 8
MAX_VARINT_BYTES = 10
# Epoch milliseconds that still fit a Spark timestamp (microseconds in a long).
MAX_EPOCH_MS = 9_000_000_000_000_000

# The two schemas of the fleet: 11 is a reading (doubles value, moisture and
# temperature), 12 a feed point (double value); an epoch-ms long follows both.
READING_SCHEMA_ID = 11
POINT_SCHEMA_ID = 12


# The high bit of each of the eight bytes of a word.
CONTINUATION_BITS = 0x8080808080808080


def _signed64(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _word(h: Column, offset: Column, nbytes: int) -> Column:
    """Bytes ``offset .. offset + nbytes - 1`` of a hex text as one big-endian BIGINT, zero-padded past the end."""
    digits = F.rpad(F.substr(h, offset * 2 + 1, F.lit(2 * nbytes)), 2 * nbytes, "0")
    return F.conv(digits, 16, -10).cast("bigint")


def _byte(word: Column, pos: int) -> Column:
    """Byte ``pos`` (0 = most significant) of an 8-byte word."""
    return F.shiftrightunsigned(word, 8 * (7 - pos)).bitwiseAND(F.lit(255))


def _reverse_bytes(word: Column) -> Column:
    out = F.lit(0).cast("bigint")
    for i in range(DOUBLE_BYTES):
        out = out.bitwiseOR(F.shiftleft(_byte(word, i), 8 * i))
    return out


def _double_from_bits(bits: str) -> Column:
    """IEEE 754 value of a BIGINT bit pattern column (sign, exponent, mantissa combined exactly)."""
    b = F.col(bits)
    exp = F.shiftrightunsigned(b, 52).bitwiseAND(F.lit(2047))
    mant = b.bitwiseAND(F.lit((1 << 52) - 1)).cast("double")
    two = F.lit(2.0)
    magnitude = (
        F.when(exp == 2047, F.when(mant == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
        .when(exp == 0, mant * F.pow(two, F.lit(-1074)))
        .otherwise((mant + F.lit(float(1 << 52))) * F.pow(two, exp - F.lit(1075)))
    )
    return F.when(b < 0, -magnitude).otherwise(magnitude)


def safe_timestamp_millis(ms: Column | str) -> Column:
    m = F.col(ms) if isinstance(ms, str) else ms
    return F.when(m.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(m))


def decode_frames(df: DataFrame, value: str = "value", prefix: str = "") -> DataFrame:
    """Add the decoded fields of the framed message in column ``value``.

    Adds ``verdict`` (missing, bad_magic, truncated, unknown_schema, bad_body
    or ok, the first that applies), ``schema_id`` (NULL only for missing,
    bad_magic and truncated), ``value``, ``moisture``, ``temperature``
    (doubles, set only for ok; the last two only for schema 11), ``ts_ms``
    and ``ts`` (the body's epoch-ms long), each name prefixed by ``prefix``.
    The body must end exactly with the long: one to ten bytes, each but the
    last with its continuation bit set.
    """
    v = F.col(value)
    d = df.withColumn("_h", F.hex(v)).withColumn("_n", F.coalesce(F.octet_length(v), F.lit(0)))
    unsigned_id = F.conv(F.substring("_h", 3, 8), 16, 10).cast("bigint")
    d = d.withColumn("_sid", F.when(unsigned_id >= F.lit(1 << 31), unsigned_id - F.lit(1 << 32)).otherwise(unsigned_id).cast("int"))
    long_at = F.when(F.col("_sid") == READING_SCHEMA_ID, F.lit(HEADER_BYTES + 3 * DOUBLE_BYTES)).otherwise(F.lit(HEADER_BYTES + DOUBLE_BYTES))
    d = d.withColumn("_at", long_at)
    d = d.withColumn("_w1", _word(F.col("_h"), F.col("_at"), 8)).withColumn("_w2", _word(F.col("_h"), F.col("_at") + 8, 2))
    length = F.col("_n") - F.col("_at")
    # Continuation bits: set on every byte of the long but its last.  Bytes past
    # the frame's end read as zero, so one mask comparison per word checks that
    # the long ends exactly at the last byte.
    head_mask, tail_mask = F.lit(0), F.lit(0)
    for n_bytes in range(MAX_VARINT_BYTES, 0, -1):
        head = sum(0x80 << (8 * (7 - i)) for i in range(min(n_bytes - 1, 8)))
        tail = 0x8000 if n_bytes == MAX_VARINT_BYTES else 0
        head_mask = F.when(length == n_bytes, F.lit(_signed64(head))).otherwise(head_mask)
        tail_mask = F.when(length == n_bytes, F.lit(tail)).otherwise(tail_mask)
    valid = (
        length.between(1, MAX_VARINT_BYTES)
        & (F.col("_w1").bitwiseAND(F.lit(_signed64(CONTINUATION_BITS))) == head_mask)
        & (F.col("_w2").bitwiseAND(F.lit(0x8080)) == tail_mask)
    )
    raw = F.lit(0).cast("bigint")
    for i in range(MAX_VARINT_BYTES):
        b = _byte(F.col("_w1"), i) if i < 8 else F.shiftrightunsigned(F.col("_w2"), 8 * (9 - i)).bitwiseAND(F.lit(255))
        raw = raw.bitwiseOR(F.when(F.lit(i) < length, F.shiftleft(b.bitwiseAND(F.lit(127)), 7 * i)).otherwise(F.lit(0).cast("bigint")))
    d = d.withColumn("_vok", F.coalesce(valid, F.lit(False))).withColumn("_vraw", raw)
    verdict = (
        F.when(v.isNull() | (F.col("_n") == 0), F.lit("missing"))
        .when(F.substring("_h", 1, 2) != "00", F.lit("bad_magic"))
        .when(F.col("_n") < HEADER_BYTES, F.lit("truncated"))
        .when(~F.col("_sid").isin(READING_SCHEMA_ID, POINT_SCHEMA_ID), F.lit("unknown_schema"))
        .when(~F.col("_vok"), F.lit("bad_body"))
        .otherwise(F.lit("ok"))
    )
    d = d.withColumn("_verdict", verdict)
    ok = F.col("_verdict") == "ok"
    is11 = ok & (F.col("_sid") == READING_SCHEMA_ID)
    for k in range(3):
        d = d.withColumn(f"_b{k}", _reverse_bytes(_word(F.col("_h"), F.lit(HEADER_BYTES + k * DOUBLE_BYTES), 8)))
    ts_ms = F.when(ok, F.shiftrightunsigned(F.col("_vraw"), 1).bitwiseXOR(-(F.col("_vraw").bitwiseAND(F.lit(1)))))
    d = d.withColumn("_ts_ms", ts_ms)
    out = d.withColumns(
        {
            f"{prefix}verdict": F.col("_verdict"),
            f"{prefix}schema_id": F.when(~F.col("_verdict").isin("missing", "bad_magic", "truncated"), F.col("_sid")),
            f"{prefix}value": F.when(ok, _double_from_bits("_b0")),
            f"{prefix}moisture": F.when(is11, _double_from_bits("_b1")),
            f"{prefix}temperature": F.when(is11, _double_from_bits("_b2")),
            f"{prefix}ts_ms": F.col("_ts_ms"),
            f"{prefix}ts": safe_timestamp_millis("_ts_ms"),
        }
    )
    return out.drop("_h", "_n", "_sid", "_at", "_w1", "_w2", "_vok", "_vraw", "_verdict", "_b0", "_b1", "_b2", "_ts_ms")


# ------------------------------------------------------------------ encoding


def _bits_of_double(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the IEEE 754 bit pattern (canonical NaN) of a double column as a BIGINT column."""
    v = F.col(value)
    two = F.lit(2.0)
    d = df.withColumn("_a", F.abs(v))
    a = F.col("_a")
    finite = ~F.isnan(v) & (a != F.lit(float("inf"))) & (a > 0)
    d = d.withColumn("_e0", F.when(finite, F.floor(F.log2(a))).cast("int"))
    # log2 may be off by one near powers of two; settle the exponent exactly.
    d = d.withColumn("_e1", F.when(F.pow(two, "_e0") > a, F.col("_e0") - 1).otherwise(F.col("_e0")))
    d = d.withColumn("_e", F.when(F.pow(two, F.col("_e1") + 1) <= a, F.col("_e1") + 1).otherwise(F.col("_e1")))
    e = F.col("_e")
    normal = F.shiftleft((e + 1023).cast("bigint"), 52).bitwiseOR(((a / F.pow(two, e) - F.lit(1.0)) * F.lit(float(1 << 52))).try_cast("bigint"))
    magnitude = (
        F.when(F.isnan(v), F.lit(0x7FF8000000000000))
        .when(a == F.lit(float("inf")), F.lit(0x7FF0000000000000))
        .when(a == 0, F.lit(0))
        .when(e < -1022, (a / F.pow(two, F.lit(-1074))).try_cast("bigint"))
        .otherwise(normal)
    ).cast("bigint")
    # The text form keeps the sign of zero ("-0.0").
    negative = ~F.isnan(v) & ((v < 0) | ((v == 0) & v.cast("string").startswith("-")))
    d = d.withColumn(out, F.when(negative, magnitude.bitwiseOR(F.lit(-(1 << 63)))).otherwise(magnitude))
    return d.drop("_a", "_e0", "_e1", "_e")


def _le_hex(bits: str) -> Column:
    return F.lpad(F.hex(_reverse_bytes(F.col(bits))), 16, "0")


def _varint_hex(n: str) -> Column:
    """Zigzag variable-length encoding of a BIGINT column, as hex."""
    x = F.col(n).cast("bigint")
    z = F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))
    parts = []
    for i in range(MAX_VARINT_BYTES):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(127))
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < MAX_VARINT_BYTES - 1 else F.lit(False)
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        needed = F.lit(True) if i == 0 else F.shiftrightunsigned(z, 7 * i) != 0
        parts.append(F.when(needed, F.lpad(F.hex(byte), 2, "0")))
    return F.concat_ws("", *parts)


def encode_frames(df: DataFrame, schema: int, doubles: list[str], ts_ms: str, out: str) -> DataFrame:
    """Add column ``out``: the framed message of ``schema`` with ``doubles`` then the long ``ts_ms``."""
    d = df
    for k, c in enumerate(doubles):
        d = _bits_of_double(d, c, f"_bits{k}")
    header = F.lit("00" + format(schema & 0xFFFFFFFF, "08X"))
    d = d.withColumn("_zz", F.col(ts_ms).cast("bigint"))
    d = d.withColumn(out, F.unhex(F.concat(header, *[_le_hex(f"_bits{k}") for k in range(len(doubles))], _varint_hex("_zz"))))
    return d.drop("_zz", *[f"_bits{k}" for k in range(len(doubles))])
