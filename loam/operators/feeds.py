"""Broker messages: audit decoding, the dashboard's JSON relay, and JSON-sent points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loam.functions.frames import POINT_SCHEMA_ID, decode_frames, safe_timestamp_millis
from loam.functions.scalars import json_value

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every broker message with its frame verdict and decoded fields."""
    raw = messages.select("topic", "partition", "offset", "timestamp", "key", "value")
    return decode_frames(raw, "value")


def audit_messages(messages: DataFrame) -> DataFrame:
    """One row per message: verdict, schema id and decoded fields."""
    return decode_messages(messages).select("topic", "partition", "offset", "verdict", "schema_id", "value", "moisture", "temperature", "ts")


def point_messages(messages: DataFrame) -> DataFrame:
    """Messages that decode as schema-12 points (value, timestamp)."""
    d = decode_messages(messages)
    return d.where((F.col("verdict") == "ok") & (F.col("schema_id") == POINT_SCHEMA_ID))


def relay_json(messages: DataFrame) -> DataFrame:
    """Each decodable point message as the browser's JSON ``{"value":..,"timestamp":..}``.

    NaN values are sent as ``null``; the value's spelling round-trips to the
    same double.
    """
    pts = point_messages(messages)
    obj = F.struct(F.when(~F.isnan("value"), F.col("value")).alias("value"), F.col("ts_ms").alias("timestamp"))
    return pts.select(F.col("topic").alias("feed_id"), "partition", "offset", F.to_json(obj, {"ignoreNullFields": "false"}).alias("point"))


def json_points(messages: DataFrame) -> DataFrame:
    """Points sent as JSON text: objects with a numeric ``value`` and an integer ``timestamp``."""
    text = F.col("value").cast("string")
    v = json_value(text)
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    vtype = F.schema_of_variant(F.try_variant_get(v, "$.value", "variant"))
    ttype = F.schema_of_variant(F.try_variant_get(v, "$.timestamp", "variant"))
    numeric = vtype.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | vtype.startswith("DECIMAL")
    usable = F.coalesce(is_obj & numeric & ttype.isin(*_INTEGRAL), F.lit(False))
    parsed = messages.select("topic", "partition", "offset", usable.alias("_ok"), v.alias("_v")).where("_ok")
    ms = F.try_variant_get(F.col("_v"), "$.timestamp", "bigint")
    return parsed.select(
        F.col("topic").alias("feed_id"),
        "partition",
        "offset",
        F.try_variant_get(F.col("_v"), "$.value", "double").alias("value"),
        safe_timestamp_millis(ms).alias("ts"),
    )
