"""Broker message jobs: audit, JSON relay, JSON-sent points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loam.operators import feeds as ops
from loam.plans.common import prepare, table


def decode_feed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every broker message decoded, with a verdict."""
    prepare(spark)
    return ops.audit_messages(table(spark, folder, "feed_messages"))


def relay_feed_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable point messages as the dashboard's JSON points."""
    prepare(spark)
    return ops.relay_json(table(spark, folder, "feed_messages"))


def json_feed_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points that producers sent as JSON text."""
    prepare(spark)
    return ops.json_points(table(spark, folder, "feed_messages"))
