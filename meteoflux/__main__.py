"""Command line: run the ingest job, or print the serving figures of a table folder.

  python -m meteoflux ingest --root <shared folder> --files <landed messages> \\
      [--reading-log <path>] [--alert-log <path>] [--once]
  python -m meteoflux ingest --root <shared folder> --brokers <host:port> --topic <name> ...
  python -m meteoflux serve --root <shared folder>      (what an ingest job stored)
  python -m meteoflux serve --tables <folder>

Use spark-submit to run it on a cluster (with the Kafka connector on the classpath
for --brokers).
"""

from __future__ import annotations

import argparse

from meteoflux.config import DEFAULT_TOPIC


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meteoflux")
    sub = parser.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="run the ingest job until stopped, or once with --once")
    ing.add_argument("--root", required=True, help="shared folder for the store and checkpoint")
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--files", help="landed message files (Parquet with the topic's schema)")
    src.add_argument("--brokers", help="Kafka bootstrap servers")
    ing.add_argument("--topic", default=DEFAULT_TOPIC)
    ing.add_argument("--reading-log", help="existing reading log (Parquet) to build on")
    ing.add_argument("--alert-log", help="existing alert log (Parquet) to build on")
    ing.add_argument("--trigger", default="5 seconds", help="processing-time trigger")
    ing.add_argument("--max-per-trigger", type=int,
                     help="files (--files) or offsets (--brokers) per micro-batch")
    ing.add_argument("--once", action="store_true", help="process what is there, then stop")
    srv = sub.add_parser("serve", help="print the serving figures and newest rows")
    served = srv.add_mutually_exclusive_group(required=True)
    served.add_argument("--tables", help="folder with <table>.parquet files")
    served.add_argument("--root", help="shared folder of an ingest job")
    args = parser.parse_args(argv)

    from meteoflux.session import build_session

    spark = build_session(app_name=f"meteoflux-{args.command}")
    if args.command == "serve" and args.root:
        from meteoflux.operators import views
        from meteoflux.streaming.store import open_store

        store = open_store(spark, args.root)  # every view is as of the last commit read here
        store.serving_figures().show(truncate=False)
        views.latest_alerts(store.latest_alerts()).show(truncate=False)
        views.recent_log(store.latest_readings()).show(truncate=False)
        return
    if args.command == "serve":
        from meteoflux.plans import logs

        logs.dashboard_kpis(spark, args.tables).show(truncate=False)
        logs.latest_alerts(spark, args.tables).show(truncate=False)
        logs.recent_log(spark, args.tables).show(truncate=False)
        return

    from meteoflux.sources.topic import (OFFSETS_PER_TRIGGER, read_topic_files,
                                          read_topic_kafka)
    from meteoflux.streaming.ingest import start_ingest

    if args.files:
        stream = read_topic_files(spark, args.files, args.max_per_trigger)
    else:
        stream = read_topic_kafka(spark, args.brokers, args.topic,
                                  max_offsets_per_trigger=args.max_per_trigger
                                  or OFFSETS_PER_TRIGGER)
    query, _ = start_ingest(spark, stream, args.root, args.reading_log, args.alert_log,
                            available_now=args.once, processing_time=args.trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
