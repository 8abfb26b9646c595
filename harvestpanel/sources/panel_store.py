"""The saved panel: reading it, replacing it safely, exporting it as CSV, and
building it from season files when it cannot be read.

A saved panel is either a plain Parquet dataset (as produced by an earlier
cleaning run) or a folder of published versions (see :mod:`snapshots`), which
is what this library writes so that a failed save never damages the panel
that readers use.
"""

from __future__ import annotations

import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harvestpanel import spec
from harvestpanel.operators.features import build_feature_table
from harvestpanel.sources import season_files, snapshots

PANEL_TYPES = {
    spec.KEY: "string",
    **{m: "double" for m in spec.MEASURES},
    spec.REMARKS: "double",
    spec.SEASON: "string",
    spec.YEAR: "int",
    spec.SEASON_YEAR: "string",
}


def panel_schema_ok(df: DataFrame) -> bool:
    """The panel's columns are present with their types."""
    types = dict(df.dtypes)
    return all(types.get(c) == PANEL_TYPES[c] for c in spec.PANEL_COLUMNS)


def stored_state(spark: SparkSession, path: str) -> str:
    """Names the files at ``path`` by their times and sizes, without reading them."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
        found = files.agg(F.count("*"), F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    except AnalysisException:
        return "absent"
    return f"files {found[0]}:{found[1]}"


def read_panel(spark: SparkSession, path: str, rebuilt_path: str | None = None) -> DataFrame:
    """The saved panel: the newest version published at ``rebuilt_path`` or ``path``, else plain Parquet at ``path``.

    A rebuilt panel stands in for what lay at ``path`` when it was built.  Once
    something else lies there, that counts again.
    """
    rebuilt = snapshots.latest(spark, rebuilt_path) if rebuilt_path is not None else None
    if rebuilt is not None and rebuilt["details"] in ("", stored_state(spark, path)):
        return snapshots.read_published(spark, rebuilt_path)
    if snapshots.latest(spark, path) is not None:
        return snapshots.read_published(spark, path)
    return spark.read.parquet(path)


#: What Spark says of a file that isn't Parquet, as opposed to storage that fails for the moment.
DAMAGED = re.compile("is not a Parquet file|CANNOT_READ_FILE_FOOTER|Could not read footer|FAILED_READ_FILE.CANNOT_READ")


def try_read_panel(spark: SparkSession, path: str, rebuilt_path: str | None = None) -> DataFrame | None:
    """The saved panel when it is readable with the panel's columns and types, else None."""
    try:
        panel = read_panel(spark, path, rebuilt_path)
    except (AnalysisException, FileNotFoundError):
        return None
    except Exception as error:
        if DAMAGED.search(str(error)):
            return None
        raise
    return panel if panel_schema_ok(panel) else None


def save_panel(panel: DataFrame, path: str, details: str = "") -> DataFrame:
    """Publish the panel, sorted chronologically, as the new current version at ``path``.

    Readers keep seeing the previous version until the new one is complete.
    Earlier versions are kept for rollback.  ``details`` go to the version's manifest.
    A sort reads its rows twice, first to find the ranges: they are kept, so that they are made once.
    """
    spark = panel.sparkSession
    keep = panel.storageLevel == StorageLevel.NONE
    if keep:
        panel.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        snapshots.publish_table(season_files.chronological(panel), path, details)
    finally:
        if keep:
            panel.unpersist()
    return read_panel(spark, path)


def ingest(
    landing: DataFrame, panel_path: str, rejects_path: str, report_path: str, columns: tuple[str, ...] | None = None, details: str = ""
) -> DataFrame:
    """Ingest a landing table: publish the panel, the rejected files and the per-file report.

    The files are parsed once and the parse is kept for the three outputs.  A folder of
    small files is read in very many tasks; the two short lists are written by a few.
    Fails when no file is accepted.  Returns the published panel, with all
    columns or those given; ``file_name`` may be one of them.
    """
    parsed = season_files.parsed_files(landing).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parsed.filter(F.col("reason").isNull())
        if accepted.limit(1).count() == 0:
            raise ValueError("no season file could be loaded")
        writers = landing.sparkSession.sparkContext.defaultParallelism
        rejected = parsed.filter(F.col("reason").isNotNull()).select("file_name", "reason")
        snapshots.publish_table(rejected.coalesce(writers), rejects_path)
        snapshots.publish_table(accepted.select("file_name", spec.SEASON, spec.YEAR, "rows_kept").coalesce(writers), report_path)
        rows = season_files.lines_to_rows(parsed, ("file_name",)).select(*(columns or spec.INGEST_COLUMNS))
        panel = save_panel(rows, panel_path, details)
    finally:
        parsed.unpersist()
    return panel


def load_or_build_features(
    spark: SparkSession,
    panel_path: str,
    landing: DataFrame,
    refresh: bool = False,
    rebuilt_path: str | None = None,
) -> DataFrame:
    """Features of the saved panel; when it is unreadable or ``refresh`` is set,
    the panel is first rebuilt from ``landing``.

    A rebuilt panel is published at ``rebuilt_path``, where :func:`read_panel`
    finds it before the one at ``panel_path``; by default that is
    ``panel_path`` itself.  Rejected files and the per-file report are
    published beside it.
    """
    if not refresh:
        current = try_read_panel(spark, panel_path, rebuilt_path)
        if current is not None:
            return build_feature_table(current)
    target = (rebuilt_path or panel_path).rstrip("/")
    replaced = stored_state(spark, panel_path) if rebuilt_path else ""
    rebuilt = ingest(landing, target, f"{target}_rejected_files", f"{target}_file_report", spec.PANEL_COLUMNS, replaced)
    return build_feature_table(rebuilt)


def _plain_decimal(col) -> F.Column:
    """Text of a double in plain decimal notation, without an exponent.

    Integral values print without a fraction; other values keep up to 18
    decimals with trailing zeros removed.
    """
    as_decimal = col.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_decimal, r"0+$", ""), r"\.$", "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.coalesce(trimmed, col.cast("string")))


def export_panel_csv(panel: DataFrame, folder: str) -> str:
    """Publish the panel as CSV files with a header under ``folder``.

    Each export is a new version that replaces the previous one for readers
    (:func:`read_panel_csv`) once it is complete; nothing already in the
    folder is deleted.  Numbers are written in plain decimal and NULL as an
    empty cell.  Returns the folder holding this version's files.
    """
    text = panel.select(
        *[
            (_plain_decimal(F.col(c)) if t == "double" else F.col(c).cast("string")).alias(c)
            for c, t in panel.dtypes
        ]
    )
    version, version_folder, created = snapshots.new_version(folder)
    text.write.option("header", True).option("emptyValue", "").csv(f"{version_folder}/data")
    snapshots.commit(panel.sparkSession, folder, version, created, "csv")
    return f"{version_folder}/data"


def read_panel_csv(spark: SparkSession, folder: str, types: dict[str, str]) -> DataFrame:
    """Read the newest exported panel back: the header binds columns, every
    cell is text cast to its type, and empty cells are NULL."""
    entry = snapshots.latest(spark, folder)
    if entry is None:
        raise FileNotFoundError(f"no exported panel under {folder}")
    schema = ", ".join(f"`{c}` string" for c in types)
    raw = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .schema(schema)
        .csv(f"{folder.rstrip('/')}/{entry['version']}/data")
    )
    return raw.select(
        *[
            (F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).try_cast(t) if t != "string" else F.col(c)).alias(c)
            for c, t in types.items()
        ]
    )
