"""What is wrong inside season files: cells without a usable number, and totals that don't add up.

Both reports read each file once, in the task that holds it, and shuffle only counts and sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import parse_number, strip_text
from harvestpanel.sources import season_files

TOTAL_LINES = ("SRI_LANKA", "TOTAL")
#: Measures of which a total line gives the sum.
ADDED_UP = (*spec.AREAS, spec.NET_HARVESTED, spec.PRODUCTION)


def cell_issues(landing: DataFrame) -> DataFrame:
    """Per file, district and measure: how many lines had a missing, non-numeric or derived figure."""
    lines = season_files.raw_lines(season_files.parsed_files(landing), ("file_name",)).filter("_kept")

    def issue(measure: str):
        cell = F.col(f"_raw_{measure}")
        absent = "derived" if measure in season_files.SUMMED else "missing"
        return (
            F.when(~F.col(f"_has_{measure}"), absent)
            .when(cell.isNull() | cell.isin(*spec.NULL_SENTINELS), "missing")
            .when(parse_number(cell).isNull(), "non_numeric")
        )

    found = F.filter(F.array(*[F.struct(F.lit(m).alias("measure"), issue(m).alias("issue")) for m in spec.MEASURES]), lambda x: x["issue"].isNotNull())
    district = F.upper(strip_text(F.col(f"_raw_{spec.KEY}"))).alias(spec.KEY)
    rows = lines.select("file_name", district, F.explode(found).alias("found")).select("file_name", spec.KEY, "found.*")
    return rows.groupBy("file_name", spec.KEY, "measure", "issue").agg(F.count("*").alias("lines"))


def total_line_gaps(landing: DataFrame) -> DataFrame:
    """Per file with a total line and per measure that adds up: the printed total beside the sum of the district lines."""
    raw = season_files.raw_lines(season_files.parsed_files(landing), ("file_name",))
    lines = season_files.line_values(raw, ("file_name", "line", "_kept"))
    is_total = F.coalesce(F.col(spec.KEY).isin(*TOTAL_LINES), F.lit(False))
    sums = [F.coalesce(F.sum(F.when(F.col("_kept") & ~is_total, F.col(m))), F.lit(0.0)).alias(f"sum_{m}") for m in ADDED_UP]
    files = lines.groupBy("file_name").agg(F.min(F.when(is_total, F.struct("line", *ADDED_UP))).alias("total"), *sums).filter("total IS NOT NULL")
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"total.{m}").alias("printed_total"), F.col(f"sum_{m}").alias("district_sum")) for m in ADDED_UP])
    rows = files.select("file_name", F.explode(figures).alias("figure")).select("file_name", "figure.*")
    return rows.withColumn("difference", F.col("district_sum") - F.col("printed_total"))
