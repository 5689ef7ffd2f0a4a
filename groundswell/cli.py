"""The command line: `python -m groundswell <command>`."""

import argparse
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundswell import plans, schema
from groundswell.functions.decay import DEFAULT_RULE, ScoreRule
from groundswell.operators.answers import archive_to_records, to_answers
from groundswell.operators.decoding import decode_avro
from groundswell.plans.scores.history import trend_scores_backfill
from groundswell.session import build_session
from groundswell.sinks.console import print_rows
from groundswell.sinks.tables import VersionedTable
from groundswell.sources.broker import Broker
from groundswell.sources.tables import read_folder, stream_folder, stream_numbered_lines
from groundswell.streaming import (
    archive,
    attendance,
    boards,
    frequent,
    pacing,
    producer,
    scoring,
    tailing,
    windows,
)
from groundswell.streaming.connections import GAP_WAIT_MS
from groundswell.streaming.job import OutputFolder, StreamJob

# The streams that `follow` runs over archive rows, each with the folders that it writes.
RSVP_STREAM_JOBS = {
    "event-scores": (scoring.score_events, ["scores"]),
    "topic-scores": (scoring.score_topics, ["scores"]),
    "member-scores": (scoring.score_distinct_members, ["scores"]),
    "fading-scores": (scoring.score_with_fading_state, ["scores"]),
    "event-lives": (scoring.score_lives, ["lives"]),
    "current-rsvps": (attendance.keep_current_rsvps, ["rsvps", "quarantine"]),
    "headcounts": (attendance.keep_headcounts, ["headcounts"]),
    "cancellations": (attendance.match_cancellations, ["matches"]),
    "minute-counts": (windows.count_event_minutes, ["counts", "late"]),
    "sliding-counts": (windows.count_topics_sliding, ["counts"]),
    "event-activity": (windows.track_activity, ["activity"]),
    "burst-alerts": (windows.alert_on_topic_bursts, ["alerts"]),
    "frequent-topics": (frequent.summarise_topics, ["summary"]),
}

# Those of the streams whose first folder is a table of upserts, which `export` can read.
KEYED_OUTPUTS = {
    "current-rsvps": attendance.current_rsvps_table,
    "headcounts": attendance.headcounts_table,
    "cancellations": attendance.cancellations_table,
    "sliding-counts": windows.sliding_counts_table,
    "event-activity": windows.activity_table,
    "frequent-topics": frequent.summary_table,
}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the landed feed as keyed Avro messages."""
    with _create_stream_job(spark, args) as job:
        log = _start_producer(spark, args, args.output, job)
        if args.broker:
            producer.forward_to_broker(log, Broker(args.broker, args.topic), job)
        if args.console:
            producer.show_records(log, job)
        _await_jobs(args, job)


def score(spark: SparkSession, args: Namespace) -> None:
    """Keep a trend score per event from the message log, and append it after every batch."""
    with _create_stream_job(spark, args) as job:
        _start_scorer(args, _read_message_stream(args, job), job)
        _await_jobs(args, job)


def trends(spark: SparkSession, args: Namespace) -> None:
    """Run `publish` and `score` together, joined by a folder of messages."""
    with _create_stream_job(spark, args, "/producer") as publisher, _create_stream_job(
        spark, args, "/scorer"
    ) as scorer:
        log = _start_producer(spark, args, f"{args.output}/log", publisher)
        _start_scorer(args, log.follow(), scorer)
        _await_jobs(args, publisher, scorer)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Print the scores of the events that each trigger touches."""
    with _create_stream_job(spark, args) as job:
        scoring.score_each_trigger(
            _read_message_stream(args, job), args.output, job, _rule(args)
        )
        _await_jobs(args, job)


def tail(spark: SparkSession, args: Namespace) -> None:
    """Print and store every record that comes after the log's latest offsets."""
    with _create_stream_job(spark, args) as job:
        tailing.deliver_messages(
            _read_message_stream(args, job), args.output, job, not args.quiet
        )
        _await_jobs(args, job)


def pace(spark: SparkSession, args: Namespace) -> None:
    """Like `score`, but close batches on the slowest of partitions that are read unevenly."""
    with _create_stream_job(spark, args) as job:
        if args.broker or args.starting == "latest":
            messages = _read_message_stream(args, job).withColumn(
                "poll_no", F.lit(None).cast("long")
            )
        else:
            messages = stream_folder(
                spark, args.source, schema.POLLED_MESSAGES, args.limit
            )
        pacing.score_with_partition_alignment(
            messages, args.output, job, args.idle_polls, _rule(args)
        )
        _await_jobs(args, job)


def board(spark: SparkSession, args: Namespace) -> None:
    """Append the top events or topics of every batch of the message log."""
    start = (
        boards.publish_top_events if args.of == "events" else boards.publish_top_topics
    )
    with _create_stream_job(spark, args) as job:
        answers = scoring.decode_answers_for_scoring(_read_message_stream(args, job))
        published = start(answers, args.output, job, args.size, _rule(args))
        if args.console:
            job.show(published.follow())
        _await_jobs(args, job)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load the message log into a typed archive; its output folder serves as `--data-dir`."""
    with _create_stream_job(spark, args) as job:
        folders = f"{args.output}/rsvps.parquet", f"{args.output}/quarantine"
        archive.archive_messages(_read_message_stream(args, job), *folders, job)
        _await_jobs(args, job)


def dedupe(spark: SparkSession, args: Namespace) -> None:
    """Copy landing archive rows, without those that are resends."""
    with _create_stream_job(spark, args) as job:
        rsvps = stream_folder(spark, args.source, schema.RSVPS, args.limit)
        archive.deduplicate_resends(rsvps, args.output, job)
        _await_jobs(args, job)


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streams over landing archive rows."""
    start, folders = RSVP_STREAM_JOBS[args.stream]
    rsvps = stream_folder(spark, args.source, schema.RSVPS, args.limit)
    with _create_stream_job(spark, args) as job:
        outputs = (f"{args.output}/{name}" for name in folders)
        start(to_answers(archive_to_records(rsvps)), *outputs, job)
        _await_jobs(args, job)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the current rows of a table that `follow` keeps by upserts, as plain Parquet."""
    _, (folder, *_) = RSVP_STREAM_JOBS[args.stream]
    table = KEYED_OUTPUTS[args.stream](spark, f"{args.source}/{folder}")
    VersionedTable(spark, args.output).replace(table.read())


def dump(spark: SparkSession, args: Namespace) -> None:
    """Decode the whole message log, from its earliest offsets, into a table."""
    if args.broker:
        messages = Broker(args.broker, args.topic).read_all(spark)
    else:
        messages = read_folder(spark, args.source, schema.MESSAGES)
    records = decode_avro(messages).filter("record IS NOT NULL").drop("payload")
    VersionedTable(spark, args.output).replace(to_answers(records))


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Export the state of a stopped `score` as a table that `--saved-scores` can load."""
    VersionedTable(spark, args.output).replace(
        scoring.read_score_state(spark, args.checkpoint)
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Recompute the whole score history from the archive."""
    trend_scores_backfill(spark, args.data_dir, _rule(args), args.output)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a job over a folder of tables, and store or print its result."""
    result = get_batch_jobs()[args.job](spark, args.data_dir)
    if args.output:
        VersionedTable(spark, args.output).replace(result)
    else:
        print_rows(result)


def get_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The functions of `(spark, data_dir)` in `groundswell.plans`, by name."""
    found = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in (import_module(entry.name) for entry in found)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="groundswell")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True)

    def command(handler: Callable, *groups: Callable) -> argparse.ArgumentParser:
        summary = handler.__doc__
        own = commands.add_parser(handler.__name__, help=summary, description=summary)
        own.set_defaults(handler=handler)
        for add_options in groups:
            add_options(own)
        return own

    command(publish, _feed_options, _broker_options, _stream_options, _console_option)
    command(score, _log_options, _stream_options, _scorer_options)
    command(trends, _feed_options, _stream_options, _scorer_options)
    command(watch, _log_options, _stream_options, _rule_options)
    following = command(tail, _log_options, _stream_options)
    following.add_argument(
        "--quiet", action="store_true", help="store without printing"
    )
    following.set_defaults(starting="latest")
    command(pace, _log_options, _stream_options, _rule_options).add_argument(
        "--idle-polls",
        type=int,
        default=pacing.IDLE_POLLS,
        help="after so many polls without a message, a partition is no longer waited for",
    )
    ranking = command(
        board, _log_options, _stream_options, _rule_options, _console_option
    )
    ranking.add_argument("of", choices=["events", "topics"])
    ranking.add_argument("--size", type=int, default=boards.LEADERBOARD_SIZE)
    command(ingest, _log_options, _stream_options)
    command(dedupe, _source_option, _stream_options)
    command(follow, _source_option, _stream_options).add_argument(
        "stream", choices=RSVP_STREAM_JOBS
    )
    exporting = command(export, _output_option)
    exporting.add_argument("stream", choices=KEYED_OUTPUTS)
    exporting.add_argument(
        "--source", required=True, help="the output folder of `follow`"
    )
    command(dump, _log_options, _output_option)
    command(snapshot, _output_option).add_argument("--checkpoint", required=True)
    command(backfill, _tables_option, _output_option, _rule_options)
    running = command(run, _tables_option)
    running.add_argument("job", choices=get_batch_jobs(), metavar="job")
    running.add_argument("--output")
    running.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}"
        for name, job in get_batch_jobs().items()
    )
    running.epilog = "\n".join(summaries)
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.handler(SparkSession.getActiveSession() or build_session(args.master), args)


def _tables_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="holds each table as <name>.parquet"
    )


def _source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="the folder in which input lands"
    )


def _output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write to")


def _console_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--console", action="store_true", help="also print what is written"
    )


def _feed_options(parser: argparse.ArgumentParser) -> None:
    _source_option(parser)
    parser.add_argument(
        "--format",
        choices=["chunks", "lines", "text"],
        default="chunks",
        help="Parquet shaped like feed_chunks or feed_lines, or text with one record per line",
    )
    parser.add_argument(
        "--gap-wait-ms",
        type=int,
        default=GAP_WAIT_MS,
        help="how long chunks wait for an earlier one that has not landed",
    )


def _broker_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--broker", help="also send to these Kafka bootstrap servers")
    parser.add_argument("--topic", default=schema.LOG_NAME)


def _log_options(parser: argparse.ArgumentParser) -> None:
    where = parser.add_mutually_exclusive_group(required=True)
    where.add_argument("--source", help="a folder of messages")
    where.add_argument("--broker", help="Kafka bootstrap servers")
    parser.add_argument("--topic", default=schema.LOG_NAME)
    parser.add_argument(
        "--starting",
        choices=["earliest", "latest"],
        help="where a new stream starts; by default a broker and `tail` start at the latest",
    )


def _stream_options(parser: argparse.ArgumentParser) -> None:
    _output_option(parser)
    parser.add_argument(
        "--checkpoint", required=True, help="where progress and state are kept"
    )
    parser.add_argument(
        "--trigger-seconds", type=float, default=StreamJob.trigger_seconds
    )
    parser.add_argument(
        "--lateness-ms",
        type=int,
        default=StreamJob.lateness_ms,
        help="how long a batch is held open for messages that are read out of order",
    )
    parser.add_argument(
        "--limit", type=int, help="the most files or messages per trigger"
    )
    parser.add_argument(
        "--until",
        choices=["stopped", "caught-up", "drained"],
        default="stopped",
        help="a job that has caught up can resume; a drained one has closed its last batches",
    )


def _rule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--batch-ms", type=int, default=DEFAULT_RULE.batch_ms)
    parser.add_argument("--period-ms", type=int, default=DEFAULT_RULE.period_ms)
    parser.add_argument(
        "--decay", type=float, default=DEFAULT_RULE.decay, help="lost per period"
    )
    parser.add_argument(
        "--weight", type=float, default=DEFAULT_RULE.weight, help="added per yes"
    )
    parser.add_argument(
        "--clamp", action="store_true", help="let late batches inflate nothing"
    )


def _scorer_options(parser: argparse.ArgumentParser) -> None:
    _rule_options(parser)
    _console_option(parser)
    parser.add_argument(
        "--saved-scores", help="a snapshot, or other Parquet, to start from"
    )


def _rule(args: Namespace) -> ScoreRule:
    return ScoreRule(args.batch_ms, args.period_ms, args.decay, args.weight, args.clamp)


def _create_stream_job(
    spark: SparkSession, args: Namespace, subfolder: str = ""
) -> StreamJob:
    return StreamJob(
        spark, args.checkpoint + subfolder, args.trigger_seconds, args.lateness_ms
    )


def _read_message_stream(args: Namespace, job: StreamJob) -> DataFrame:
    if args.broker:
        broker = Broker(args.broker, args.topic)
        return broker.subscribe(job.spark, args.starting or "latest", args.limit)
    if args.starting == "latest":
        return tailing.subscribe_from_latest(args.source, job, args.limit)
    return stream_folder(job.spark, args.source, schema.MESSAGES, args.limit)


def _start_producer(
    spark: SparkSession, args: Namespace, log: str, job: StreamJob
) -> OutputFolder:
    if args.format == "chunks":
        chunks = stream_folder(spark, args.source, schema.FEED_CHUNKS, args.limit)
        return producer.publish_chunks(chunks, log, job, args.gap_wait_ms)
    if args.format == "lines":
        lines = stream_folder(spark, args.source, schema.FEED_LINES, args.limit)
    else:
        lines = stream_numbered_lines(spark, args.source, args.limit)
    return producer.publish_lines(lines, log, job)


def _read_saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    snapshots = VersionedTable(spark, folder)
    if snapshots.version():
        return snapshots.read()
    return read_folder(spark, folder, schema.SAVED_SCORES)


def _start_scorer(args: Namespace, messages: DataFrame, job: StreamJob) -> None:
    saved = (
        _read_saved_scores(job.spark, args.saved_scores) if args.saved_scores else None
    )
    folders = f"{args.output}/scores", f"{args.output}/quarantine"
    scores = scoring.score_messages(messages, *folders, job, _rule(args), saved)
    if args.console:
        job.show(scores.follow())


def _await_jobs(args: Namespace, *jobs: StreamJob) -> None:
    """Let the started jobs, upstream ones first, run for as long as `--until` says."""
    if args.until == "stopped":
        with suppress(KeyboardInterrupt):
            while all(job.keeps_running() for job in jobs):
                pass
    for job in jobs:
        if args.until == "caught-up":
            job.flush()
        elif args.until == "drained":
            job.drain()
