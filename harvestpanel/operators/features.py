"""Feature table, model inputs, district codes and input scaling.

The feature table is the panel with missing measures set to 0 and six derived
columns.  The model matrix selects thirteen inputs from it, the last being the
district's code: its rank among the sorted training districts.  Requests are
turned into the same thirteen inputs with the scoring defaults for ratios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import flag, guarded_ratio
from harvestpanel.functions.positions import ordered_position


def _derived(df: DataFrame, sown_total, defaults=(0.0, 0.0, 0.0), null_numerator_as_zero=False) -> DataFrame:
    """Add the three ratios, the two season flags and the year offset."""

    def num(c):
        return F.coalesce(F.col(c), F.lit(0.0)) if null_numerator_as_zero else F.col(c)

    eff_default, major_default, rainfed_default = defaults
    return df.withColumns(
        {
            spec.EFFICIENCY: guarded_ratio(num(spec.TOTAL_HARVESTED), sown_total, eff_default),
            spec.MAJOR_RATIO: guarded_ratio(num(spec.SOWN[0]), sown_total, major_default),
            spec.RAINFED_RATIO: guarded_ratio(num(spec.SOWN[2]), sown_total, rainfed_default),
            spec.IS_YALA: flag(F.col(spec.SEASON), spec.YALA),
            spec.IS_MAHA: flag(F.col(spec.SEASON), spec.MAHA),
            spec.YEAR_OFFSET: (F.col(spec.YEAR) - F.lit(spec.ORIGIN_YEAR)).cast("int"),
        }
    )


def build_feature_table(panel: DataFrame) -> DataFrame:
    """The panel with NULL measures as 0, plus efficiency, two area shares,
    season flags and the year offset.  Ratios are 0 unless total sown area is
    above 0; they are not capped."""
    filled = panel.select(
        F.col(spec.KEY),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in spec.MEASURES],
        F.col(spec.SEASON),
        F.col(spec.YEAR).cast("int").alias(spec.YEAR),
        F.col(spec.SEASON_YEAR),
    )
    # NaN counts as missing too.
    filled = filled.select(
        F.col(spec.KEY),
        *[F.when(F.isnan(F.col(c)), F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in spec.MEASURES],
        spec.SEASON,
        spec.YEAR,
        spec.SEASON_YEAR,
    )
    return _derived(filled, F.col(spec.TOTAL_SOWN)).select(*spec.FEATURE_TABLE_COLUMNS)


def encode_keys(panel_or_features: DataFrame) -> DataFrame:
    """``District, code``: each distinct district's 0-based rank in binary order.

    The rank is computed with a range-partitioned position rather than a
    window over all districts, so the number of districts is not limited by
    one task.
    """
    keys = panel_or_features.select(spec.KEY).distinct()
    coded = ordered_position(keys, [], [spec.KEY], name="code")
    return coded.select(spec.KEY, F.col("code").cast("int").alias("code"))


def _with_codes(rows: DataFrame, codes: DataFrame, key_col: str) -> DataFrame:
    """Left-join district codes on ``key_col``; unknown districts get -1."""
    lookup = codes.select(F.col(spec.KEY).alias("_code_key"), F.col("code").alias("_code"))
    joined = rows.join(lookup, rows[key_col] == lookup["_code_key"], "left")
    return joined.withColumn(spec.KEY_CODE, F.coalesce(F.col("_code"), F.lit(-1))).drop("_code_key", "_code")


def model_feature_matrix(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Thirteen unscaled model inputs and two targets per feature-table row."""
    coded = _with_codes(features, codes, spec.KEY)
    return coded.select(
        spec.KEY,
        spec.SEASON,
        spec.YEAR,
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in spec.MODEL_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in spec.TARGETS],
    )


def request_key(col) -> F.Column:
    """The lookup key of a user-typed district: upper case, not trimmed."""
    return F.upper(col)


def request_features(requests: DataFrame) -> DataFrame:
    """Requests as model inputs, before district coding.

    Ratios use the scoring defaults (0.9, 0.5, 0.3) unless total sown area is
    given and above 0, in which case a missing numerator counts 0.  Totals are
    never derived from their parts; scheme areas pass on with NULL as 0.
    """
    keyed = requests.withColumn("District_key", request_key(F.col(spec.KEY)))
    derived = _derived(
        keyed,
        F.col(spec.TOTAL_SOWN),
        defaults=spec.REQUEST_RATIO_DEFAULTS,
        null_numerator_as_zero=True,
    )
    return derived.select(
        "request_id",
        "District_key",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in (*spec.SOWN, *spec.HARVESTED)],
        spec.EFFICIENCY,
        spec.MAJOR_RATIO,
        spec.RAINFED_RATIO,
        spec.IS_YALA,
        spec.IS_MAHA,
        spec.YEAR_OFFSET,
    )


def key_code_lookup(requests: DataFrame, codes: DataFrame) -> DataFrame:
    """Each request's district code, matching the upper-cased name exactly; -1 if unseen."""
    keyed = requests.select("request_id", request_key(F.col(spec.KEY)).alias("District_key"))
    return _with_codes(keyed, codes, "District_key").select(
        "request_id", "District_key", F.col(spec.KEY_CODE).cast("int").alias(spec.KEY_CODE)
    )


def request_model_inputs(requests: DataFrame, codes: DataFrame, carry: list[str]) -> DataFrame:
    """The thirteen unscaled model inputs of each request row, keeping ``carry``.

    Same rules as :func:`request_features` plus the district code; the code
    lookup on the upper-cased district is the only join.
    """
    keyed = requests.withColumn("District_key", request_key(F.col(spec.KEY)))
    derived = _derived(
        keyed, F.col(spec.TOTAL_SOWN), defaults=spec.REQUEST_RATIO_DEFAULTS, null_numerator_as_zero=True
    )
    coded = _with_codes(derived, codes, "District_key")
    return coded.select(
        *dict.fromkeys(carry),
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in (*spec.SOWN, *spec.HARVESTED)],
        *[F.col(c).cast("double").alias(c) for c in spec.MODEL_FEATURES[6:]],
    )


def standard_scale(matrix: DataFrame) -> DataFrame:
    """``feature, position, mean, scale`` for the thirteen inputs.

    Mean and population standard deviation over all rows, in one aggregate;
    a feature with no spread gets scale 1.
    """
    aggs = []
    for c in spec.MODEL_FEATURES:
        aggs.append(F.avg(c).alias(f"m_{c}"))
        aggs.append(F.stddev_pop(c).alias(f"s_{c}"))
    wide = matrix.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(i).alias("position"),
            F.col(f"m_{c}").alias("mean"),
            F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0)).alias("scale"),
        )
        for i, c in enumerate(spec.MODEL_FEATURES)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def scaled_columns(scaler: dict[str, tuple[float, float]]) -> list:
    """Column expressions ``(x - mean) / scale`` for the thirteen inputs, in order."""
    return [
        ((F.col(c) - F.lit(scaler[c][0])) / F.lit(scaler[c][1])).alias(c) for c in spec.MODEL_FEATURES
    ]
