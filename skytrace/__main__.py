"""Command line: run a batch job, or the continuous pipeline.

    python -m skytrace job airline_perf /data/tables /data/out/airline_perf
    spark-submit --py-files skytrace.zip skytrace/__main__.py pipeline \\
        --brokers host:9092 --topic positions --output-dir s3://bucket/flights \\
        --checkpoint-dir s3://bucket/checkpoints --sink csv

`pipeline` reads Kafka (or, with --landed-log, Parquet files landed from the
topic) and runs the history and the three windowed aggregates until one of
them fails or all stop.
"""

from __future__ import annotations

import argparse
import importlib
import json

from skytrace.session import build_session


def _connect_factory(spec: str | None):
    if not spec:
        return None
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="skytrace")
    sub = parser.add_subparsers(dest="command", required=True)

    job = sub.add_parser("job", help="run one batch job over a folder of tables")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("output")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    sub.add_parser("list", help="list the batch jobs")
    sub.add_parser("tables", help="print the statements that create the database tables")

    pipe = sub.add_parser("pipeline", help="run the streaming history and aggregates")
    pipe.add_argument("--brokers")
    pipe.add_argument("--topic", default="positions")
    pipe.add_argument("--starting-offsets", default="latest", help="earliest, latest or JSON {partition: offset}")
    pipe.add_argument("--partitions", type=int, default=3, help="partitions of the topic")
    pipe.add_argument("--landed-log", help="read Parquet files landed from the topic instead of Kafka")
    pipe.add_argument("--output-dir")
    pipe.add_argument("--checkpoint-dir", required=True)
    pipe.add_argument("--sink", default="csv", help="csv, jdbc or both (any case)")
    pipe.add_argument("--trigger", default="10 seconds")
    pipe.add_argument("--output-mode", default="complete", choices=["complete", "update"],
                      help="rewrite every window each trigger, or only the windows that changed")
    pipe.add_argument("--dedup-horizon", help="bound the de-duplication state of a landed log, e.g. '6 hours'")
    pipe.add_argument("--with-latest", action="store_true", help="also keep each flight's latest position")
    pipe.add_argument("--jdbc-url")
    pipe.add_argument("--jdbc-properties", default="{}", help="JSON object of JDBC connection properties")
    pipe.add_argument("--jdbc-connect", help="module:function returning a DB-API connection (default: Spark's JDBC driver)")

    publish = sub.add_parser("publish", help="send the positions of landed live-feed documents to the topic")
    publish.add_argument("documents", help="folder of text files, one document per line")
    publish.add_argument("--brokers", required=True)
    publish.add_argument("--topic", default="positions")
    publish.add_argument("--checkpoint-dir", required=True, help="remembers which files are published")
    publish.add_argument("--trigger", help="interval, e.g. '10 seconds'; without it, publish what has landed and end")
    args = parser.parse_args(argv)

    if args.command == "list":
        from skytrace.jobs import JOBS

        print("\n".join(sorted(JOBS)))
        return

    if args.command == "tables":
        from skytrace.sinks.tables import table_definitions

        print(";\n".join(table_definitions()) + ";")
        return

    spark = build_session()
    if args.command == "job":
        from skytrace.jobs import JOBS

        df = JOBS[args.name](spark, args.tables_dir)
        df.write.mode("errorifexists").format(args.format).save(args.output)
        return

    if args.command == "publish":
        from skytrace.operators.encode import encode_messages
        from skytrace.operators.snapshots import ingest_snapshots
        from skytrace.sinks.kafka import kafka_publish_stream
        from skytrace.sources.snapshots import snapshot_files_source

        messages = encode_messages(ingest_snapshots(snapshot_files_source(spark, args.documents, streaming=True)))
        kafka_publish_stream(messages, args.brokers, args.topic, args.checkpoint_dir, args.trigger).awaitTermination()
        return

    from skytrace.sinks.fanout import Sinks
    from skytrace.sources.log import kafka_source, position_log_stream
    from skytrace.streaming.jobs import await_all, decoded_stream, run_pipeline, start_latest_positions

    sinks = Sinks(
        args.sink,
        output_dir=args.output_dir,
        jdbc_url=args.jdbc_url,
        jdbc_properties=json.loads(args.jdbc_properties),
        connect=_connect_factory(args.jdbc_connect),
    )
    if args.landed_log:
        log, dedupe = position_log_stream(spark, args.landed_log), True
        starts = None if args.starting_offsets in ("earliest", "latest") else {
            int(k): int(v) for k, v in json.loads(args.starting_offsets).items()
        }
    else:
        offsets = args.starting_offsets
        if offsets not in ("earliest", "latest"):
            offsets = {int(k): int(v) for k, v in json.loads(offsets).items()}
        log, dedupe, starts = kafka_source(spark, args.brokers, args.topic, offsets, partitions=args.partitions), False, None
    queries = run_pipeline(
        log, sinks, args.checkpoint_dir, trigger=args.trigger, deduplicate=dedupe,
        dedup_horizon=args.dedup_horizon, starts=starts, output_mode=args.output_mode,
    )
    if args.with_latest:
        records = decoded_stream(log, dedupe, args.dedup_horizon, starts)
        queries.append(
            start_latest_positions(records, sinks, f"{args.checkpoint_dir.rstrip('/')}/latest_positions", args.trigger)
        )
    await_all(queries)


if __name__ == "__main__":
    main()
