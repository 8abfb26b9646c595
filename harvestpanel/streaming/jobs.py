"""Continuous jobs: ingest season files, keep statistics of their series, score requests and judge checks as they arrive.

All of them are Structured Streaming queries whose progress lives in a
checkpoint folder, so a stopped or failed query resumes where it left off:

* season files: three queries over the same landing stream append the panel
  rows, the rejected files and the per-file counts, each parsed by the batch
  ingest rules, through the exactly-once Parquet file sink: a batch replayed
  after a failure is committed once, and files of a failed attempt are never
  read.
* series statistics: Spark's streaming state holds the row that counts for each
  district, season and year, so a batch reads its own files only, and a file that
  revises an earlier one replaces its figures.  After each batch the statistics are
  published whole; a batch that is repeated publishes the same ones.
* requests: each request_id is scored once, however late it or its repeat
  arrives, with a bundle loaded once, and appended with the exactly-once
  Parquet file sink.  State holds one key per request, so sessions should keep
  it in RocksDB, as the recommended settings do.
* checks: verdicts against district statistics computed once at start,
  appended with the exactly-once Parquet file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from harvestpanel import spec
from harvestpanel.operators import anomaly, model, stats
from harvestpanel.sources import releases, season_files, snapshots


def _run(writer, available_now: bool) -> StreamingQuery:
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()


# ------------------------------------------------------------------ season files


def season_file_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """A stream of landing-table rows from a Parquet file, or from the files matching ``pattern`` in a folder."""
    reader = spark.readStream.schema(season_files.LANDING_SCHEMA).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def season_folder_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of season CSV files landing in ``folder``, oldest first."""
    reader = spark.readStream.format("binaryFile").option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return season_files.with_landing_columns(reader.load(folder))


def ingest_stream(
    landing: DataFrame,
    panel_table: str,
    rejects_table: str,
    report_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start appending the cleaned rows, the rejects and the per-file counts.

    Each output is its own query with its own progress under ``checkpoint``.
    """
    outputs = (
        ("panel", season_files.panel_rows(landing), panel_table),
        ("rejects", season_files.rejected_files(landing), rejects_table),
        ("report", season_files.ingest_file_report(landing), report_table),
    )
    queries = []
    for name, rows, table in outputs:
        writer = (
            rows.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .option("path", table)
            .outputMode("append")
        )
        queries.append(_run(writer, available_now))
    return queries


def series_stats_stream(landing: DataFrame, stats_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start keeping the statistics of every district and season current; the newest are read with :func:`snapshots.read_published`."""

    def publish(current: DataFrame, batch: int) -> None:
        snapshots.publish_table(stats.current_series_stats(current), stats_path, f"batch {batch}")

    current = releases.current_panel(landing, (spec.AVG_YIELD, spec.PRODUCTION))
    writer = current.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).outputMode("complete")
    return _run(writer, available_now)


# ------------------------------------------------------------------ requests


def table_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    pattern: str = "*.parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """A stream of rows from a Parquet file, or from the files matching ``pattern`` in a folder, oldest first."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def score_stream(
    requests: DataFrame,
    bundle: model.Bundle,
    out_table: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring each new request once and appending the scores."""
    distinct = requests.dropDuplicates(["request_id"])
    scored = model.predict(bundle, distinct, ["request_id", spec.KEY, spec.SEASON, spec.YEAR])
    writer = scored.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer.option("path", out_table), available_now)


# ------------------------------------------------------------------ checks


def frozen_key_stats(key_stats: DataFrame, path: str) -> DataFrame:
    """Compute district statistics once and read them back as a fixed table."""
    snapshots.publish_table(key_stats, path)
    return snapshots.read_published(key_stats.sparkSession, path)


def check_stream(
    checks: DataFrame,
    key_stats: DataFrame,
    out_table: str,
    checkpoint: str,
    threshold: float = spec.DEFAULT_THRESHOLD,
    available_now: bool = True,
) -> StreamingQuery:
    """Start judging each arriving check and appending its verdict."""
    verdicts = anomaly.anomaly_report(checks, key_stats, threshold)
    writer = verdicts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer.option("path", out_table), available_now)


def run_to_end(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for available-now queries to consume their input, raising an error if any failed."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
