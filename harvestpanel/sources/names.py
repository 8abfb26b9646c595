"""District names repaired: misspelt names rejoin the district whose history they continue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.sources.releases import district_rows


def _shortened(name: Column) -> Column:
    """The name and what is left of it without each one of its characters: two names one edit apart share such a form."""
    places = F.sequence(F.lit(1), F.length(name))
    without = F.transform(places, lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.length(name) > 0, without).otherwise(F.array().cast("array<string>"))))


def repaired_names(panel: DataFrame) -> DataFrame:
    """``name, repaired`` for each name that is a misspelling.

    A name is established when it has more than half of all seasons.  Another
    one is a misspelling when exactly one established name is one edit away
    and has none of its seasons.
    """
    seasons = F.collect_set(F.struct(spec.SEASON, spec.YEAR)).alias("seasons")  # one entry per season of the calendar
    names = panel.groupBy(F.col(spec.KEY).alias("name")).agg(seasons)
    total = panel.select(spec.SEASON, spec.YEAR).distinct().count()
    established = F.size("seasons") * 2 > total
    forms = names.select("name", "seasons", established.alias("established"), F.explode(_shortened(F.col("name"))).alias("form"))
    right = forms.filter("established").select("form", F.col("name").alias("known"), F.col("seasons").alias("known_seasons"))
    near = forms.filter("NOT established").join(right, "form").filter(F.levenshtein("name", "known") == 1)
    apart = near.filter(~F.arrays_overlap("seasons", "known_seasons")).select("name", "known").distinct()
    return apart.groupBy("name").agg(F.count("*").alias("n"), F.min("known").alias("repaired")).filter("n = 1").drop("n")


def repair_district_names(panel: DataFrame) -> DataFrame:
    """The panel's district lines under repaired names, with the name as it was in ``reported_as``."""
    rows = district_rows(panel.select(*spec.PANEL_COLUMNS, F.col(spec.KEY).alias("reported_as")))
    joined = rows.join(repaired_names(rows).withColumnRenamed("name", spec.KEY), spec.KEY, "left")
    return joined.withColumn(spec.KEY, F.coalesce("repaired", spec.KEY)).select(*spec.PANEL_COLUMNS, "reported_as")
