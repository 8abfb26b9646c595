"""Replace-on-write outputs that readers never see half written.

A published output lives at ``<base>/<version>/``.  Its files are written
first; a one-row manifest at ``<version>/manifest`` is written last, and only a
version with a manifest counts.  Readers pick the newest such version.  A
writer that fails part-way leaves an unlisted folder and the previous version
stays current, on any file system Spark can write to, since the only
operations are Spark writes and reads.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "manifest"
MANIFEST_SCHEMA = "version string, created_ms long, details string"


def new_version(base: str) -> tuple[str, str, int]:
    """A fresh version name and folder under ``base``."""
    created = int(time.time() * 1000)
    version = f"v{created}-{uuid.uuid4().hex[:8]}"
    return version, f"{base.rstrip('/')}/{version}", created


def commit(spark: SparkSession, base: str, version: str, created: int, details: str = "") -> None:
    """Mark a version complete by writing its manifest."""
    row = [(version, created, details)]
    spark.createDataFrame(row, MANIFEST_SCHEMA).coalesce(1).write.json(f"{base.rstrip('/')}/{version}/{MANIFEST}")


def latest(spark: SparkSession, base: str):
    """The manifest row of the newest complete version, or None when there is none."""
    try:
        manifests = spark.read.schema(MANIFEST_SCHEMA).json(f"{base.rstrip('/')}/*/{MANIFEST}")
        rows = manifests.orderBy(F.col("created_ms").desc(), F.col("version").desc()).limit(1).collect()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def publish_table(df: DataFrame, base: str, details: str = "") -> str:
    """Write ``df`` as Parquet in a new version and commit it; returns the data folder."""
    version, folder, created = new_version(base)
    df.write.parquet(f"{folder}/data")
    commit(df.sparkSession, base, version, created, details)
    return f"{folder}/data"


def read_published(spark: SparkSession, base: str) -> DataFrame:
    """The newest committed table under ``base``."""
    entry = latest(spark, base)
    if entry is None:
        raise FileNotFoundError(f"no committed version under {base}")
    return spark.read.parquet(f"{base.rstrip('/')}/{entry['version']}/data")
