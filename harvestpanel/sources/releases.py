"""The panel that the season files make up now, and how it differs from a saved one.

Files are sent again, unchanged or revised, so one district's season can be reported
many times.  The current panel has it once, from the file that landed last.  Footnotes,
totals and the stars that mark provisional figures are cleaned away by the same rules on
both sides of a comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.sources import season_files

ROW_KEY = (spec.KEY, spec.SEASON, spec.YEAR)
#: Names of lines that sum up a file or close it.
NOT_DISTRICTS = ("SRI_LANKA", "TOTAL", "FINAL")
_MARKS_BEHIND = r"(?U)[\s\x{1c}-\x{1f}*]+$"


def district_rows(panel: DataFrame) -> DataFrame:
    """The rows of single districts, whose names have no marks behind them."""
    named = panel.filter(~F.col(spec.KEY).startswith("*")).withColumn(spec.KEY, F.regexp_replace(spec.KEY, _MARKS_BEHIND, ""))
    return named.filter(~F.col(spec.KEY).isin(*NOT_DISTRICTS))


def current_panel(landing: DataFrame, measures: tuple[str, ...] = tuple(spec.MEASURES)) -> DataFrame:
    """One row per district, season and year, taken whole from the file that landed last, with ``file_name``.

    Ties go to the greater file name, then to the later line.  The choice is an
    aggregate with partial results on every task, so a season sent many times
    never gathers in one place.  ``landing`` may be a stream, whose state then holds
    the chosen rows; fewer ``measures`` keep that state small.
    """
    carry = ("file_name", "modified_at", "line")
    rows = district_rows(season_files.lines_to_rows(season_files.parsed_files(landing), carry))
    latest = F.max(F.struct("modified_at", "file_name", "line", *measures, spec.SEASON_YEAR)).alias("latest")
    return rows.groupBy(*ROW_KEY).agg(latest).select(
        spec.KEY, *[F.col(f"latest.{c}") for c in measures], spec.SEASON, spec.YEAR, f"latest.{spec.SEASON_YEAR}", "latest.file_name"
    )


def panel_changes(saved: DataFrame, current: DataFrame) -> DataFrame:
    """Every figure in which the current panel differs from the saved one.

    ``old_values`` holds the saved panel's distinct values, several when its
    repeated rows disagree.  Both panels meet in one aggregate, so neither is
    joined to the other.
    """
    old = district_rows(saved).select(*ROW_KEY, *[F.col(m).alias(f"old_{m}") for m in spec.MEASURES])
    new = current.select(*ROW_KEY, *[F.col(m).alias(f"new_{m}") for m in spec.MEASURES])
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*ROW_KEY).agg(
        *[F.sort_array(F.collect_set(f"old_{m}")).alias(f"old_{m}") for m in spec.MEASURES],
        *[F.max(f"new_{m}").alias(f"new_{m}") for m in spec.MEASURES],
    )
    figures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_values"), F.col(f"new_{m}").alias("new_value")) for m in spec.MEASURES])
    rows = both.select(*ROW_KEY, F.explode(figures).alias("figure")).select(*ROW_KEY, "figure.*")
    new_values = F.when(F.col("new_value").isNull(), F.array().cast("array<double>")).otherwise(F.array("new_value"))
    change = F.when(F.size("old_values") == 0, "added").when(F.col("new_value").isNull(), "removed").otherwise("changed")
    return rows.filter(F.col("old_values") != new_values).withColumn("change", change)


# ---------------------------------------------------------------- figures that contradict each other


def contradictory_figures(current: DataFrame) -> DataFrame:
    """Figures of the current panel that the same row's other figures contradict.

    Sums and products may differ by 1 or by one percent; a harvested area may
    be smaller than what it is part of, but not greater.  A check that needs a
    missing figure is skipped.
    """
    sums = {name: (F.col(total), sum((F.col(x) for x in parts[1:]), F.col(parts[0])), False) for name, (total, parts) in zip(("sown_sum", "harvested_sum"), season_files.SUMMED.items())}
    areas = zip(("major_harvested", "minor_harvested", "rainfed_harvested", "all_harvested"), (*spec.HARVESTED, spec.TOTAL_HARVESTED), (*spec.SOWN, spec.TOTAL_SOWN))
    parts = {name: (F.col(harvested), F.col(sown), True) for name, harvested, sown in areas}
    checks = sums | parts | {
        "nett_extent": (F.col(spec.NET_HARVESTED), F.col(spec.TOTAL_HARVESTED), True),
        "production": (F.col(spec.PRODUCTION), F.col(spec.AVG_YIELD) * F.col(spec.NET_HARVESTED) / 1000, False),
    }
    stated = F.array(*[F.struct(F.lit(name).alias("check"), a.alias("stated"), b.alias("implied"), F.lit(most).alias("most")) for name, (a, b, most) in checks.items()])
    rows = current.select(*ROW_KEY, "file_name", F.explode(stated).alias("c")).select(*ROW_KEY, "c.*", "file_name")
    gap = F.abs(F.col("stated") - F.col("implied"))
    fails = (gap > 1) & (100 * gap > F.abs("implied")) & (~F.col("most") | (F.col("stated") > F.col("implied")))
    return rows.filter(fails).drop("most")


def production_change_causes(current: DataFrame) -> DataFrame:
    """Each season's change in production since the year before, split into what area, yield and missing figures explain.

    A district's row stands for its own year and, one year on, for the year
    before, so both years meet in one aggregate.
    """
    rows = current.select(*ROW_KEY, F.col(spec.PRODUCTION).alias("q"), F.col(spec.NET_HARVESTED).alias("a"))
    turns = F.explode(F.array(F.lit(0), F.lit(1))).alias("back")
    spread = rows.select("*", turns).withColumn(spec.YEAR, F.col(spec.YEAR) + F.col("back"))
    own = [F.max(F.when(F.col("back") == back, F.col(x))).alias(f"{x}{1 - back}") for x in ("q", "a") for back in (0, 1)]
    held = [F.max((F.col("back") == back).cast("int")).alias(f"has{1 - back}") for back in (0, 1)]
    pairs = spread.groupBy(*ROW_KEY).agg(*own, *held)
    compared = F.coalesce(F.col("q0").isNotNull() & F.col("q1").isNotNull() & (F.col("a0") > 0) & (F.col("a1") > 0), F.lit(False))
    pairs = pairs.withColumns({"compared": compared, "r0": F.when(compared, F.col("q0") / F.col("a0")), "r1": F.when(compared, F.col("q1") / F.col("a1"))})
    zero = F.lit(0.0)
    change = F.coalesce("q1", zero) - F.coalesce("q0", zero)
    found = pairs.groupBy(spec.SEASON, spec.YEAR).agg(
        F.count(F.when(F.col("compared"), 1)).alias("districts"),
        F.sum(F.coalesce("q0", zero)).alias("previous_production"),
        F.sum(F.coalesce("q1", zero)).alias("production"),
        F.coalesce(F.sum((F.col("a1") - F.col("a0")) * (F.col("r0") + F.col("r1")) / 2 * F.when(F.col("compared"), 1)), zero).alias("area_effect"),
        F.coalesce(F.sum((F.col("r1") - F.col("r0")) * (F.col("a0") + F.col("a1")) / 2), zero).alias("yield_effect"),
        F.coalesce(F.sum(F.when(~F.col("compared"), change)), zero).alias("other_effect"),
        F.max("has0").alias("before"),
        F.max("has1").alias("now"),
    )
    return found.filter("before = 1 AND now = 1").drop("before", "now")
