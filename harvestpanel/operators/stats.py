"""Panel summaries: overview, district lists, recent rows and per-district statistics.

Every summary is a single grouped aggregate, so Spark combines partial results
on each task before it shuffles anything; a district with a large share of the
rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import round_half_even, season_rank, trunc_long


def dataset_overview(panel: DataFrame) -> DataFrame:
    """Rows, distinct districts, distinct years, first and last year."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(spec.KEY).alias("districts"),
        F.count_distinct(spec.YEAR).alias("years"),
        F.min(spec.YEAR).cast("int").alias("first_year"),
        F.max(spec.YEAR).cast("int").alias("last_year"),
    )


def dataset_overview_approx(panel: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`dataset_overview`, with a HyperLogLog++ estimate of the district
    count.  It needs no shuffle of distinct values, only a fixed-size sketch per task."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(spec.KEY, relative_sd).cast("double").alias("districts"),
        F.count_distinct(spec.YEAR).alias("years"),
        F.min(spec.YEAR).cast("int").alias("first_year"),
        F.max(spec.YEAR).cast("int").alias("last_year"),
    )


def distinct_keys(panel: DataFrame) -> DataFrame:
    """The distinct districts, sorted in binary order."""
    return panel.select(spec.KEY).distinct().orderBy(spec.KEY)


RECENT_COLUMNS = (
    spec.KEY,
    spec.SEASON,
    spec.YEAR,
    spec.AVG_YIELD,
    spec.PRODUCTION,
    spec.TOTAL_SOWN,
    spec.TOTAL_HARVESTED,
)


def recent_rows(features: DataFrame, n: int = 50) -> DataFrame:
    """The last ``n`` feature rows in (year, district, season, figures) order.

    The descending sort with a limit runs as a top-k on each task, so only
    ``n`` rows per task reach the final merge.
    """
    order = [
        F.col(spec.YEAR),
        F.col(spec.KEY),
        season_rank(F.col(spec.SEASON)),
        F.col(spec.AVG_YIELD),
        F.col(spec.PRODUCTION),
        F.col(spec.TOTAL_SOWN),
        F.col(spec.TOTAL_HARVESTED),
        F.col(spec.SEASON),
    ]
    last = features.select(*RECENT_COLUMNS).orderBy(*[c.desc() for c in order]).limit(n)
    return last.orderBy(*order)


def key_stats(features: DataFrame) -> DataFrame:
    """Per district, seasons pooled: mean, sample deviation, least and greatest
    of yield and of production."""
    y, p = F.col(spec.AVG_YIELD), F.col(spec.PRODUCTION)
    return features.groupBy(spec.KEY).agg(
        F.avg(y).alias("yield_mean"),
        F.stddev_samp(y).alias("yield_std"),
        F.min(y).alias("yield_min"),
        F.max(y).alias("yield_max"),
        F.avg(p).alias("production_mean"),
        F.stddev_samp(p).alias("production_std"),
        F.min(p).alias("production_min"),
        F.max(p).alias("production_max"),
    )


def season_stats(features: DataFrame) -> DataFrame:
    """Per district and season: mean and sample deviation of yield and
    production, rounded to 2 places with halves to even."""
    y, p = F.col(spec.AVG_YIELD), F.col(spec.PRODUCTION)
    agg = features.groupBy(spec.KEY, spec.SEASON).agg(
        F.avg(y).alias("yield_mean"),
        F.stddev_samp(y).alias("yield_std"),
        F.avg(p).alias("production_mean"),
        F.stddev_samp(p).alias("production_std"),
    )
    cols = ("yield_mean", "yield_std", "production_mean", "production_std")
    return agg.select(spec.KEY, spec.SEASON, *[round_half_even(F.col(c), 2).alias(c) for c in cols])


def key_defaults(features: DataFrame) -> DataFrame:
    """Per district: truncated mean of each sown area and mean harvest efficiency.

    These pre-fill a scenario for the district.
    """
    return features.groupBy(spec.KEY).agg(
        trunc_long(F.avg(spec.SOWN[0])).alias("major_sown"),
        trunc_long(F.avg(spec.SOWN[1])).alias("minor_sown"),
        trunc_long(F.avg(spec.SOWN[2])).alias("rainfed_sown"),
        F.avg(spec.EFFICIENCY).alias("efficiency"),
    )


def current_series_stats(current: DataFrame) -> DataFrame:
    """Per district and season of a panel with one row a year: row count, year range, yield and production statistics.

    NULL measures count as 0, deviations are sample ones, and the slope is that of
    the least-squares line of yield over years, 0 under 3 rows.  A series' figures, at
    most one a year, are added up in the order of their years, so results are the same
    to the last bit however the rows arrived.
    """
    figures = {"yield": spec.AVG_YIELD, "production": spec.PRODUCTION}
    values = [F.coalesce(F.col(c), F.lit(0.0)).alias(name) for name, c in figures.items()]
    points = F.array_sort(F.collect_list(F.struct(F.col(spec.YEAR).cast("double").alias("year"), *values))).alias("points")
    series = current.groupBy(spec.KEY, spec.SEASON).agg(
        F.count("*").alias("n"), F.min(spec.YEAR).cast("int").alias("first_year"), F.max(spec.YEAR).cast("int").alias("last_year"), points
    )

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda so_far, x: so_far + x)

    def mean(name: str) -> Column:
        # The rounded mean of equal figures can differ from them, which would make them seem to vary.
        figure = F.col(f"points.{name}")
        return F.when(F.array_min(figure) == F.array_max(figure), F.array_min(figure)).otherwise(total(figure) / F.col("n"))

    series = series.withColumns({f"{name}_mean": mean(name) for name in ("year", *figures)})

    def products(a: str, b: str) -> Column:
        return total(F.transform("points", lambda p: (p[a] - F.col(f"{a}_mean")) * (p[b] - F.col(f"{b}_mean"))))

    def deviation(name: str) -> Column:
        return F.when(F.col("n") > 1, F.sqrt(products(name, name) / (F.col("n") - 1))).alias(f"{name}_std")

    return series.select(
        spec.KEY,
        spec.SEASON,
        "n",
        "first_year",
        "last_year",
        "yield_mean",
        deviation("yield"),
        F.array_min("points.yield").alias("yield_min"),
        F.array_max("points.yield").alias("yield_max"),
        "production_mean",
        deviation("production"),
        F.when(F.col("n") >= 3, products("year", "yield") / products("year", "year")).otherwise(F.lit(0.0)).alias("slope"),
    )
