"""Command line: run a batch or streaming job over a folder of keyed logs.

    python -m tidemark.cli word_count --source /data/logs --output /data/out/run-42
    python -m tidemark.cli --stream account_balance_stream --source /data/logs --output /data/jobs/balance

A streaming job started again with the same ``--output`` resumes from its
checkpoint there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.plans.jobs import JOBS, run_job
from tidemark.streaming import merge, streams, users
from tidemark.streaming.jobs import StreamJob

STREAMS = {
    "word_count_stream": streams.run_word_count_stream,
    "word_count_changelog_stream": streams.run_word_count_changelog_stream,
    "latest_vote_stream": streams.run_latest_vote_changelog_stream,
    "latest_vote_changelog_stream": streams.run_latest_vote_changelog_stream,
    "account_balance_stream": streams.run_account_balance_stream,
    "transaction_ingest_stream": streams.run_transaction_ingest_stream,
    "enrich_purchases_stream": streams.run_enrich_purchases_stream,
    "enrich_purchases_event_time_stream": users.run_enrich_purchases_event_time_stream,
    "users_by_email_domain_stream": users.run_user_groups_stream,
    "enrich_purchases_live": streams.run_enrich_purchases_live,
    "log_archive_stream": streams.run_log_archive_stream,
    "balance_table_merge": merge.run_balance_table_merge,
    "user_profile_merge": merge.run_user_profile_merge,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted({*JOBS, *STREAMS}))
    parser.add_argument("--source", required=True, help="folder holding <log>.parquet for each log")
    parser.add_argument("--output", required=True, help="folder for results (and, streaming, checkpoints)")
    parser.add_argument("--stream", action="store_true", help="run a streaming job until caught up")
    parser.add_argument("--max-files-per-trigger", type=int, default=None)
    parser.add_argument("--every", default=None, help="keep running, with a micro-batch this often, e.g. '1 minute'")
    parser.add_argument("--log-partitions", type=int, default=None, help="partitions of all logs; changelogs need it with --every or --more-follows")
    parser.add_argument("--more-follows", action="store_true", help="the logs will go on; their newest records wait for the next run")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tidemark-{args.job}").getOrCreate()
    if args.stream or args.job in STREAMS:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        logs = {"log_partitions": args.log_partitions, "complete": not args.more_follows}
        job = StreamJob(spark, args.job, args.source, args.output, trigger=trigger, **logs)
        STREAMS[args.job](job, args.max_files_per_trigger)
        print(f"{args.job}: caught up; outputs and checkpoints under {job.root}")
    else:
        for table, path in run_job(spark, args.job, args.source, args.output).items():
            print(f"{table}: {path}")


if __name__ == "__main__":
    main()
