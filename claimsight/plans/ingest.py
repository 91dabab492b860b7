"""Ingest jobs over a folder of source tables: Bronze appends, the message topic and the
streaming ingest.

Jobs that write keep their output under a fresh folder of the shared root and return what they
wrote, read back from storage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimsight.operators import audit, silver
from claimsight.session import ensure_utc, new_workdir
from claimsight.sources import jsonl, messages
from claimsight.sources.tables import append_bronze, read_bronze, source_table
from claimsight.streaming.ingest import (promote_stream_output, read_message_stream,
                                         run_stream_once)

log = logging.getLogger(__name__)


def claim_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return source_table(spark, tables_dir, "claim_messages")


def topic_path(spark: SparkSession, tables_dir: str) -> tuple[str, dict]:
    """Where to stream the claim topic from: its own folder, or the one file among other tables.

    Streams read folders, so a topic stored as a single file is picked by name from its parent.
    """
    root = tables_dir.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/claim_messages.parquet")
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        return str(path), {}
    return root, {"pathGlobFilter": "claim_messages.parquet"}


def bronze_from_events(spark: SparkSession, tables_dir: str, target: str | None = None) -> str:
    """Append claim_events to a (new) Bronze table and return its location."""
    ensure_utc(spark)
    target = target or f"{new_workdir(spark, 'bronze')}/claims_submitted"
    append_bronze(source_table(spark, tables_dir, "claim_events"), target)
    return target


def bronze_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """claim_events appended to an empty date-partitioned Bronze table, read back."""
    return read_bronze(spark, bronze_from_events(spark, tables_dir))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages decoded into the seven claim columns."""
    return messages.decode_messages(claim_messages(spark, tables_dir))


def message_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """claim_events serialized as keyed JSON messages."""
    ensure_utc(spark)
    return messages.encode_messages(source_table(spark, tables_dir, "claim_events"))


def message_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded claims published to a 12-partition topic folder, read back with partitions."""
    target = f"{new_workdir(spark, 'topic')}/claims-intake"
    messages.publish_messages(message_encode(spark, tables_dir), target, partitions=12)
    return messages.read_published(spark, target)


def message_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys delivered more than once, with payload, partition and time spread."""
    return messages.redeliveries(claim_messages(spark, tables_dir))


def key_partition_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in more than one topic partition."""
    return messages.key_partition_violations(claim_messages(spark, tables_dir))


def late_message_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per submission date, messages that arrived on a later day."""
    return messages.late_message_dates(claim_messages(spark, tables_dir))


def landing_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing files' JSON fields by name and type, with how many lines and which files have them."""
    return jsonl.field_profile(source_table(spark, tables_dir, "landing_lines"))


def corrupt_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that are not one JSON object: the batch ingest's bad-record report."""
    lines = source_table(spark, tables_dir, "landing_lines")
    return jsonl.corrupt_lines(lines).select("file_name", "line_no", "line")


def stream_into(spark: SparkSession, topic: tuple[str, dict], output: str | None = None,
                checkpoint: str | None = None) -> str:
    """Run the streaming ingest over a topic (folder, file options) until it is drained.

    Returns the output folder. Passing the same ``output`` and ``checkpoint`` again resumes the
    query where it stopped.
    """
    ensure_utc(spark)
    work = new_workdir(spark, "stream")
    output = output or f"{work}/bronze_stream"
    checkpoint = checkpoint or f"{work}/checkpoint"
    folder, options = topic
    run_stream_once(read_message_stream(spark, path=folder, options=options), output, checkpoint)
    return output


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The claim topic streamed into its own date-partitioned Bronze folder, read back."""
    return read_bronze(spark, stream_into(spark, topic_path(spark, tables_dir)))


def duplicate_audit_report(spark: SparkSession, bronze: str) -> tuple[DataFrame, int]:
    """The ten most repeated claim ids of a stored Bronze table, and how many ids repeat."""
    rows = read_bronze(spark, bronze)
    count = audit.duplicate_key_count(rows).first()["duplicated_keys"]
    log.info("duplicated claim ids in %s: %d", bronze, count)
    return audit.top_duplicates(rows, k=10), int(count)


def duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Duplicate audit over the streamed Bronze table: its ten most repeated claim ids."""
    top, _ = duplicate_audit_report(spark, stream_into(spark, topic_path(spark, tables_dir)))
    return top


def bronze_promote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main Bronze (from claim_events) after appending the streamed Bronze output by name."""
    main = bronze_from_events(spark, tables_dir)
    promote_stream_output(spark, stream_into(spark, topic_path(spark, tables_dir)), main)
    return read_bronze(spark, main)


def stream_replay_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver claims built from the streamed Bronze, where redeliveries collapse."""
    return silver.silver_claims(read_bronze(spark, stream_into(spark, topic_path(spark, tables_dir))))


def batch_ingest(spark: SparkSession, source: str, target: str, infer: bool = False) -> int:
    """Batch job: read the JSON-lines files under ``source``, add submitted_date and append every
    row to the Bronze table ``target``; returns the number of rows ingested.

    Nothing is deduplicated or validated, so running it again appends every row again.
    """
    ensure_utc(spark)
    return append_bronze(jsonl.read_claims(spark, source, infer=infer), target)
