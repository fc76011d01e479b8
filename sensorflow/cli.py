"""Command line: run a query into a Parquet folder, a delivery job, or either end of the weather feed.

    spark-submit --py-files sensorflow.zip -m sensorflow.cli query daily_city_temperature \\
        --data /data/tables --out /data/out/daily
    python -m sensorflow.cli enrich --data /data/tables --run-log /data/runs \\
        --staging /data/staging --table wx.enriched --table-location /data/enriched \\
        --export /data/export --until 2026-03-22T00:00:00
    python -m sensorflow.cli enrich --landing /data/landing --jdbc /etc/wx/jdbc.json --registry-table sensors \\
        --jdbc-table enriched --run-log /data/runs --staging /data/staging --table wx.enriched --until ...
    spark-submit --packages <Kafka connector> -m sensorflow.cli publish --responses /data/responses \\
        --servers broker:9092 --topic wx.observations --unpublished /data/unpublished
    spark-submit --packages <Kafka connector> -m sensorflow.cli ingest --servers broker:9092 \\
        --topic wx.observations --out /data/observations --checkpoint /data/checkpoints/observations
    python -m sensorflow.cli cycle --landing /data/landing --offers /data/offers --registry /data/registry \\
        --state /data/flow --run-log /data/runs --table wx.delivered --until 2026-03-08T00:00:00
    python -m sensorflow.cli compact --observations /data/observations --merged /data/observations-merged
    python -m sensorflow.cli list

``--jdbc`` names a JSON file with the connection options (url, driver, user, password), so that no
password stands on the command line.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from datetime import datetime
from functools import partial

from sensorflow.plans import delivery_queries, message_queries, readings_queries, registry_queries
from sensorflow.streaming import queries as stream_queries

MODULES = [readings_queries, registry_queries, message_queries, delivery_queries, stream_queries]


def available_queries() -> dict:
    """Every (spark, data_dir) query function of the plan modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _connection(args) -> dict | None:
    """Connection options from the file that ``--jdbc`` names."""
    if not args.jdbc:
        return None
    with open(args.jdbc) as options:
        return json.load(options)


def _enrich(spark, args) -> int:
    """Run or retry the incremental enrichment on stored tables, or on landed files and a relational registry."""
    from sensorflow.plans.jobs import Delivery, RunLog, retry_failed_run, run_incremental_enrich
    from sensorflow.sources.files import landed_since, read_table
    from sensorflow.sources.jdbc import jdbc_scan

    jdbc = _connection(args)
    log = RunLog(spark, args.run_log)
    raw = (landed_since(spark, args.landing, log.cursor("readings_enrich")) if args.landing
           else read_table(spark, args.data, "readings"))
    sensors = (jdbc_scan(spark, jdbc, args.registry_table) if args.registry_table
               else read_table(spark, args.data, "sensors"))
    delivery = Delivery(staging_root=args.staging, catalog_table=args.table, catalog_location=args.table_location,
                        jdbc_options=jdbc, jdbc_table=args.jdbc_table, export_path=args.export)
    if args.retry:
        return retry_failed_run(spark, raw, sensors, log, delivery) or 0
    return run_incremental_enrich(spark, raw, sensors, log, delivery, until=datetime.fromisoformat(args.until))


def _cycle(spark, args) -> int:
    """Register offered devices and deliver every landed reading whose device is known by now."""
    from sensorflow.plans.jobs import Delivery, RunLog
    from sensorflow.plans.schedule import run_cycle
    delivery = Delivery(staging_root=args.state, catalog_table=args.table, catalog_location=args.table_location,
                        jdbc_options=_connection(args), jdbc_table=args.jdbc_table, export_path=args.export)
    return run_cycle(spark, args.landing, spark.read.parquet(args.offers), args.registry, args.state,
                     RunLog(spark, args.run_log), delivery, datetime.fromisoformat(args.until))


def _compact(spark, args) -> int:
    """Merge the small files of a stream's folder."""
    from sensorflow.functions.payloads import OBSERVATION_SCHEMA
    from sensorflow.sinks.compaction import merge_small_files
    return merge_small_files(spark, args.observations, args.merged, OBSERVATION_SCHEMA)


def _publish(spark, args) -> None:
    """Stamp raw weather responses and publish them; keep those that cannot be published apart."""
    from sensorflow.plans.table_jobs import route_responses
    from sensorflow.sinks.kafka import kafka_sink
    from sensorflow.sinks.message_log import log_append
    publish = (partial(log_append, folder=args.log, topic=args.topic, order="response_id") if args.log
               else partial(kafka_sink, servers=args.servers, topic=args.topic))
    route_responses(spark.read.parquet(args.responses), publish, args.unpublished)


def _ingest(spark, args) -> None:
    """Stream the message log into stored observations until stopped."""
    from sensorflow.sources.kafka import kafka_source, message_file_stream
    from sensorflow.streaming.observations import start_observation_ingest
    from sensorflow.streaming.sinks import run_until_stopped
    messages = (message_file_stream(spark, args.log) if args.log
                else kafka_source(spark, args.servers, args.topic, starting_offsets=args.starting_offsets))
    run_until_stopped(start_observation_ingest(messages, args.out, args.checkpoint, trigger=args.trigger))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sensorflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available queries")
    q = sub.add_parser("query", help="run one query and write its rows as Parquet")
    q.add_argument("name")
    q.add_argument("--data", required=True, help="folder holding one Parquet table per name")
    q.add_argument("--out", required=True)
    q.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    e = sub.add_parser("enrich", help="run the incremental enrichment job")
    e.add_argument("--data", help="folder of Parquet tables, for what --landing and --registry-table don't name")
    e.add_argument("--landing", help="folder where readings land as CSV files")
    e.add_argument("--registry-table", help="relational table of the sensor registry")
    e.add_argument("--staging", required=True)
    e.add_argument("--retry", action="store_true", help="redo the latest failed run instead")
    c = sub.add_parser("cycle", help="run one cycle of the scheduled flow: register devices, enrich and deliver")
    c.add_argument("--landing", required=True, help="folder where readings land as CSV files")
    c.add_argument("--offers", required=True, help="Parquet table of offers to the registry")
    c.add_argument("--registry", required=True, help="folder of the device registry; created when absent")
    c.add_argument("--state", required=True, help="folder of the flow's ledgers")
    for delivering in (e, c):
        delivering.add_argument("--jdbc", help="JSON file with JDBC connection options")
        delivering.add_argument("--jdbc-table", help="relational table that also receives the enriched rows")
        delivering.add_argument("--run-log", required=True)
        delivering.add_argument("--table", required=True)
        delivering.add_argument("--table-location", default=None)
        delivering.add_argument("--export", default=None)
        delivering.add_argument("--until", required=True, help="end of the run's window, ISO local time (UTC)")
    m = sub.add_parser("compact", help="merge the small files that the ingest stream leaves")
    m.add_argument("--observations", required=True, help="folder the stream writes to")
    m.add_argument("--merged", required=True, help="folder of the merged files")
    u = sub.add_parser("publish", help="stamp weather responses and publish them to a topic")
    u.add_argument("--responses", required=True, help="Parquet table of raw responses")
    u.add_argument("--unpublished", required=True, help="folder for responses that cannot be published")
    i = sub.add_parser("ingest", help="stream a topic into stored observations until stopped")
    i.add_argument("--out", required=True)
    i.add_argument("--checkpoint", required=True)
    i.add_argument("--trigger", default="300 seconds")
    i.add_argument("--starting-offsets", default="latest", help="where a stream without a checkpoint starts")
    for feed in (u, i):
        where = feed.add_mutually_exclusive_group(required=True)
        where.add_argument("--servers", help="brokers of the message log")
        where.add_argument("--log", help="folder of a message log kept in files")
        feed.add_argument("--topic", required=True)
    args = parser.parse_args(argv)
    if args.command == "enrich":
        if not args.data and not (args.landing and args.registry_table):
            parser.error("enrich needs --data, or both --landing and --registry-table")
        if (args.registry_table or args.jdbc_table) and not args.jdbc:
            parser.error("--registry-table and --jdbc-table need --jdbc")

    queries = available_queries()
    if args.command == "list":
        for name in sorted(queries):
            print(name)
        return 0

    from sensorflow.session import build_session
    from sensorflow.sources.files import read_table

    if args.command == "query":
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        spark = build_session(f"sensorflow-{args.name}", shuffle_partitions=args.partitions)
        queries[args.name](spark, args.data).write.mode("overwrite").parquet(args.out)
        return 0

    spark = build_session(f"sensorflow-{args.command}")
    if args.command in ("enrich", "cycle"):
        print(f"delivered {(_enrich if args.command == 'enrich' else _cycle)(spark, args)} rows")
    elif args.command == "compact":
        print(f"merged {_compact(spark, args)} files")
    else:
        {"publish": _publish, "ingest": _ingest}[args.command](spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
