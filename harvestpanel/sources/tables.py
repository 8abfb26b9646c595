"""Reading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads go
through ``spark.read.parquet`` so that column pruning and filter push-down reach
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL = "crop_panel"
SEASON_FILES = "season_files"
PREDICT_REQUESTS = "predict_requests"
FORECAST_REQUESTS = "forecast_requests"
YIELD_CHECKS = "yield_checks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """The table's path for a stream: written as a pattern, it may be one file as well as a folder of files."""
    path = table_path(folder, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
