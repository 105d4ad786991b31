"""Command line: scheduled and on-request runs of the fleet jobs.

    python -m loam nightly --folder TABLES --views VIEWS [--as-of TIME]
    python -m loam hourly  --folder TABLES [--as-of TIME]
    python -m loam live    --folder TABLES --job live_snapshot [--run PATH]
    python -m loam watch   --folder TABLES --run PATH [--servers BROKERS]

``nightly`` is meant for a daily schedule at 00:01: it publishes the daily
report and its JSON form as new view versions.  ``hourly`` prints the hourly
report of each sensor as JSON, newest hour first.  ``live`` drains one of
the live jobs over what has arrived and shows its result; with ``--run`` it
resumes from, and keeps, its checkpoint and views in that folder.  ``watch``
keeps archive, plant states and alerts current until it is stopped, from the
message brokers if given and otherwise from the stored messages.  Without ``--as-of`` the current time is used.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from loam.plans import live, reports
from loam.sources.broker import read_broker
from loam.sources.tables import read_table, stream_table
from loam.streaming.feeds import READINGS_TOPIC
from loam.streaming.plants import watch_plants

LIVE_JOBS = {
    "live_snapshot": live.live_snapshot,
    "live_rollup": live.live_rollup,
    "live_daily_rollup": live.live_daily_rollup,
    "live_feed_summary": live.live_feed_summary,
    "live_alerts": live.live_alerts,
    "live_monotonic_readings": live.live_monotonic_readings,
    "live_admit_waterings": live.live_admit_waterings,
    "live_feed_alerts": live.live_feed_alerts,
    "live_sensor_status": live.live_sensor_status,
    "moving_average_feed": live.moving_average_feed,
    "archive_readings": live.archive_readings,
    "live_plant_state": live.live_plant_state,
}


def _now() -> str:
    return datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loam")
    sub = parser.add_subparsers(dest="cmd", required=True)
    nightly = sub.add_parser("nightly")
    nightly.add_argument("--folder", required=True)
    nightly.add_argument("--views", required=True)
    nightly.add_argument("--as-of", default=None)
    hourly = sub.add_parser("hourly")
    hourly.add_argument("--folder", required=True)
    hourly.add_argument("--as-of", default=None)
    run = sub.add_parser("live")
    run.add_argument("--folder", required=True)
    run.add_argument("--job", required=True, choices=sorted(LIVE_JOBS))
    run.add_argument("--run", default=None)
    watch = sub.add_parser("watch")
    watch.add_argument("--folder", required=True)
    watch.add_argument("--run", required=True)
    watch.add_argument("--servers", default=None)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loam-{args.cmd}").getOrCreate()
    if args.cmd == "nightly":
        version = reports.publish_daily_report(spark, args.folder, args.views, args.as_of or _now())
        print(f"published daily report version {version}")
    elif args.cmd == "hourly":
        for row in reports.hourly_report_json(spark, args.folder, args.as_of or _now()).toLocalIterator():
            print(row["sensor_id"], row["report"])
    elif args.cmd == "watch":
        live.prepare(spark)
        messages = read_broker(spark, args.servers, [READINGS_TOPIC]) if args.servers else stream_table(spark, args.folder, "feed_messages")
        watch_plants(messages, lambda: read_table(spark, args.folder, "sensors"), args.run).awaitTermination()
    else:
        LIVE_JOBS[args.job](spark, args.folder, run=args.run).show(20, truncate=False)


if __name__ == "__main__":
    main()
