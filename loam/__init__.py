"""loam: soil-sensor fleet telemetry analytics on Spark.

The package turns readings, heartbeats, device commands and dashboard feeds
into reports, alerts, health states and live rollups.  Everything is a plain
function from DataFrames (or Columns) to DataFrames, so operators compose with
``DataFrame.transform`` and run unchanged in batch and in Structured
Streaming wherever Spark allows.

Layout:

* ``loam.functions``  - Column expressions (calibration, time labels, frames).
* ``loam.operators``  - DataFrame operators (reports, alerts, windows, logs).
* ``loam.sources``    - table readers, frame decoding, archives and views.
* ``loam.streaming``  - streaming jobs and their state handling.
* ``loam.plans``      - ready-made jobs ``(spark, folder) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans", "session"]
