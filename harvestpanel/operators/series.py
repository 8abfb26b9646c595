"""Profiles of yearly yield series.

A series is the feature rows of one (District, Season), ordered by Year, with
ties broken by Average_Yield then Total_Production; repeated rows are separate
points.  Everything a forecast needs about a series is computed here for all
series at once:

* moments (counts, means, variances, covariances) in one grouped aggregate,
  from which the linear and quadratic least-squares fits, the input drifts and
  the spreads follow in closed form;
* per-point residuals and 0-based positions, with positions assigned by a
  range-partitioned numbering so that a very long series is split over tasks;
* lagged pairs for step volatility and autocorrelation, found with an
  equi-join on (series, position) instead of a window over the whole series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import safe_correlation
from harvestpanel.functions.positions import ordered_position

SERIES = (spec.KEY, spec.SEASON)
INPUT_SLOPES = {
    "major_sown_slope": spec.SOWN[0],
    "minor_sown_slope": spec.SOWN[1],
    "rainfed_sown_slope": spec.SOWN[2],
    "efficiency_slope": spec.EFFICIENCY,
}


def series_points(features: DataFrame) -> DataFrame:
    """The columns of the feature table that series profiles read."""
    return features.select(
        *SERIES,
        spec.YEAR,
        spec.AVG_YIELD,
        spec.PRODUCTION,
        *spec.SOWN,
        spec.EFFICIENCY,
    )


def series_moments(points: DataFrame) -> DataFrame:
    """One aggregate pass of plain power sums per series.

    With ``t = Year - 2004``, ``y`` the yield and ``p`` the production, the
    sums of ``t^k`` (k <= 4), ``t^k y``, ``y^2`` and ``p^2`` are exact for
    whole-number data in any order of addition, so every fit and spread built
    from them is the same under any partitioning.  There is no distinct
    aggregate, hence a single shuffle of partial sums.
    """
    t = (F.col(spec.YEAR) - F.lit(spec.ORIGIN_YEAR)).cast("double")
    y = F.col(spec.AVG_YIELD)
    p = F.col(spec.PRODUCTION)
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.min(spec.YEAR).cast("int").alias("first_year"),
        F.max(spec.YEAR).cast("int").alias("last_year"),
        F.sum(t).alias("s_t"),
        F.sum(t * t).alias("s_tt"),
        F.sum(t * t * t).alias("s_ttt"),
        F.sum(t * t * t * t).alias("s_tttt"),
        F.sum(y).alias("s_y"),
        F.sum(t * y).alias("s_ty"),
        F.sum(t * t * y).alias("s_tty"),
        F.sum(y * y).alias("s_yy"),
        F.sum(p).alias("s_p"),
        F.sum(p * p).alias("s_pp"),
        # Sums of fractions are rounded, so whether a figure varies is judged by its range.
        (F.min(y) < F.max(y)).alias("y_varies"),
        (F.min(p) < F.max(p)).alias("p_varies"),
    ]
    for name, c in INPUT_SLOPES.items():
        aggs.append(F.sum(F.col(c)).alias(f"s_{name}"))
        aggs.append(F.sum(t * F.col(c)).alias(f"s_t_{name}"))
    return points.groupBy(*SERIES).agg(*aggs)


def _centered(moments: DataFrame) -> DataFrame:
    """n^2 times the population (co)variances, from the power sums."""
    n = F.col("n").cast("double")

    def c(a: str, b: str, ab: str, varies: str | None = None) -> Column:
        value = n * F.col(ab) - F.col(a) * F.col(b)
        return F.when(F.col(varies), value).otherwise(F.lit(0.0)) if varies else value

    cols = {
        "ctt": c("s_t", "s_t", "s_tt"),
        "ctv": c("s_t", "s_tt", "s_ttt"),
        "cvv": c("s_tt", "s_tt", "s_tttt"),
        "cty": c("s_t", "s_y", "s_ty", "y_varies"),
        "cvy": c("s_tt", "s_y", "s_tty", "y_varies"),
        "cyy": c("s_y", "s_y", "s_yy", "y_varies"),
        "cpp": c("s_p", "s_p", "s_pp", "p_varies"),
        **{f"ct_{name}": c("s_t", f"s_{name}", f"s_t_{name}") for name in INPUT_SLOPES},
    }
    return moments.withColumns(cols)


def _has_line() -> Column:
    """A line is fitted when there are 3 or more points over more than one year."""
    return (F.col("n") >= 3) & (F.col("first_year") != F.col("last_year"))


def _linear(moments: DataFrame) -> DataFrame:
    n = F.col("n").cast("double")
    slope = F.when(_has_line(), F.col("cty") / F.col("ctt")).otherwise(F.lit(0.0))
    fitted = moments.withColumns({"slope": slope, "mean_y": F.col("s_y") / n})
    # The line in years: y = a + b * year, with a from the sums over t.
    intercept = (F.col("s_y") - F.col("slope") * F.col("s_t")) / n - F.col("slope") * F.lit(float(spec.ORIGIN_YEAR))
    r2 = F.when(F.col("cyy") > 0, F.col("cty") * F.col("cty") / (F.col("ctt") * F.col("cyy"))).otherwise(F.lit(0.0))
    return fitted.withColumns(
        {
            "intercept": F.when(_has_line(), intercept).otherwise(F.col("mean_y")),
            "r2": F.when(_has_line(), r2),
            "yield_std": F.sqrt(F.greatest(F.col("cyy"), F.lit(0.0))) / n,
            "production_std": F.sqrt(F.greatest(F.col("cpp"), F.lit(0.0))) / n,
        }
    )


# The Gram determinant of (1, t, t^2) is 0 with fewer than three distinct
# years; the relative margin only absorbs rounding beyond exact sums.
CURVE_MARGIN = 1e-12


def _quadratic(moments: DataFrame) -> DataFrame:
    """Least squares of y on (t, t^2) in closed form; R squared = explained / total."""
    det = F.col("ctt") * F.col("cvv") - F.col("ctv") * F.col("ctv")
    has_curve = (F.col("n") >= 3) & (det > F.lit(CURVE_MARGIN) * F.col("ctt") * F.col("cvv"))
    c1 = (F.col("cty") * F.col("cvv") - F.col("cvy") * F.col("ctv")) / det
    c2 = (F.col("cvy") * F.col("ctt") - F.col("cty") * F.col("ctv")) / det
    with_coeffs = moments.withColumns(
        {"has_curve": has_curve, "c1": F.when(has_curve, c1), "c2": F.when(has_curve, c2)}
    )
    n = F.col("n").cast("double")
    return with_coeffs.withColumns(
        {
            "c0": (F.col("s_y") - F.col("c1") * F.col("s_t") - F.col("c2") * F.col("s_tt")) / n,
            "q_r2": F.when(
                F.col("has_curve") & (F.col("cyy") > 0),
                (F.col("c1") * F.col("cty") + F.col("c2") * F.col("cvy")) / F.col("cyy"),
            ),
        }
    )


def series_fits(points: DataFrame) -> DataFrame:
    """Moments with the linear fit, the quadratic fit, the chosen trend and the input drifts."""
    fitted = _quadratic(_linear(_centered(series_moments(points))))
    polynomial = F.col("has_curve") & (F.col("q_r2") > F.col("r2") + F.lit(spec.POLYNOMIAL_MARGIN))
    drifts = {
        name: F.when(_has_line(), F.col(f"ct_{name}") / F.col("ctt")).otherwise(F.lit(0.0)) for name in INPUT_SLOPES
    }
    return fitted.withColumns(
        {"trend_type": F.when(F.coalesce(polynomial, F.lit(False)), "polynomial").otherwise("linear"), **drifts}
    )


def linear_trend(features: DataFrame) -> DataFrame:
    """Per series: n, year range, least-squares slope and intercept of yield on
    year, and R squared; slope 0 and the mean as intercept without a line."""
    return series_fits(series_points(features)).select(
        *SERIES, "n", "first_year", "last_year", "slope", "intercept", "r2"
    )


def quadratic_trend(features: DataFrame) -> DataFrame:
    """Per series with 3 or more distinct years: y = c0 + c1 t + c2 t^2 with t = year - 2004."""
    fits = series_fits(series_points(features))
    return fits.filter("has_curve").select(*SERIES, "c0", "c1", "c2", F.col("q_r2").alias("r2"))


def trend_selection(features: DataFrame) -> DataFrame:
    """``polynomial`` when the quadratic fit beats the line's R squared by more than 0.05."""
    return series_fits(series_points(features)).select(*SERIES, "trend_type")


def input_trends(features: DataFrame) -> DataFrame:
    """Per series: yearly drift of the three sown areas and of harvest efficiency."""
    return series_fits(series_points(features)).select(*SERIES, *INPUT_SLOPES)


def residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Each point with its residual from the series' line."""
    line = fits.select(*SERIES, "n", "slope", "intercept")
    joined = points.join(line, list(SERIES), "inner")
    residual = F.col(spec.AVG_YIELD) - (F.col("intercept") + F.col("slope") * F.col(spec.YEAR).cast("double"))
    return joined.withColumn("residual", residual)


def positioned_residuals(points: DataFrame, fits: DataFrame) -> DataFrame:
    """Each point with its 0-based position in series order and its residual from the line."""
    positioned = ordered_position(
        points.select(*SERIES, spec.YEAR, spec.AVG_YIELD, spec.PRODUCTION),
        SERIES,
        [spec.YEAR, spec.AVG_YIELD, spec.PRODUCTION],
    )
    return residuals(positioned, fits)


def detrend(features: DataFrame) -> DataFrame:
    """Every point's position and its residual from the series' line."""
    points = series_points(features)
    resid = positioned_residuals(points, series_fits(points))
    return resid.select(*SERIES, "position", spec.YEAR, spec.AVG_YIELD, "residual")


def cycle_effects(resid: DataFrame) -> DataFrame:
    """Mean residual per (series, cycle length, phase) from positioned residuals."""
    lengths = F.explode(F.array(*[F.lit(L) for L in spec.CYCLE_LENGTHS])).alias("cycle_length")
    longest = F.least(F.lit(max(spec.CYCLE_LENGTHS)), F.floor(F.col("n") / 2).cast("int") - 1)
    return (
        resid.filter(F.col("n") >= spec.MIN_CYCLE_POINTS)
        .select(*SERIES, "n", "position", "residual", lengths)
        .filter(F.col("cycle_length") <= longest)
        .groupBy(*SERIES, "cycle_length", F.pmod(F.col("position"), F.col("cycle_length")).alias("phase"))
        .agg(F.avg("residual").alias("effect"))
        .select(
            *SERIES,
            F.col("cycle_length").cast("int").alias("cycle_length"),
            F.col("phase").cast("int").alias("phase"),
            "effect",
        )
    )


def cycle_profile(features: DataFrame) -> DataFrame:
    """Mean residual at each phase of cycles of 3 to 7 rows, for series of 8 or more points."""
    points = series_points(features)
    return cycle_effects(positioned_residuals(points, series_fits(points)))


def _lag_stats(resid: DataFrame) -> DataFrame:
    """Per series and lag k in (1, 2): power sums of the pairs (y[j], y[j+k]),
    exact for whole-number yields, giving step volatility and autocorrelation."""
    current = resid.select(*SERIES, "position", F.col(spec.AVG_YIELD).alias("y_now"))
    earlier = resid.select(
        *SERIES,
        F.explode(F.array(F.lit(1), F.lit(2))).alias("lag"),
        "position",
        F.col(spec.AVG_YIELD).alias("y_before"),
    ).withColumn("position", F.col("position") + F.col("lag"))
    pairs = current.join(earlier, [*SERIES, "position"], "inner")
    a, b = F.col("y_before"), F.col("y_now")
    d = b - a
    sums = pairs.groupBy(*SERIES, "lag").agg(
        F.count(F.lit(1)).cast("double").alias("m"),
        F.sum(a).alias("s_a"),
        F.sum(b).alias("s_b"),
        F.sum(a * a).alias("s_aa"),
        F.sum(b * b).alias("s_bb"),
        F.sum(a * b).alias("s_ab"),
        F.sum(d).alias("s_d"),
        F.sum(d * d).alias("s_dd"),
        # Sums of fractions are rounded, so whether a side is constant is judged by its range.
        ((F.min(a) < F.max(a)) & (F.min(b) < F.max(b))).alias("varies"),
    )
    m = F.col("m")
    var_a = m * F.col("s_aa") - F.col("s_a") * F.col("s_a")
    var_b = m * F.col("s_bb") - F.col("s_b") * F.col("s_b")
    cov = m * F.col("s_ab") - F.col("s_a") * F.col("s_b")
    spread = F.sqrt(F.greatest(m * F.col("s_dd") - F.col("s_d") * F.col("s_d"), F.lit(0.0))) / m
    stats = sums.select(*SERIES, "lag", spread.alias("step_std"), F.when(F.col("varies"), safe_correlation(cov, var_a, var_b)).alias("corr"))
    return stats.groupBy(*SERIES).agg(
        F.max(F.when(F.col("lag") == 1, F.col("step_std"))).alias("step_std"),
        F.max(F.when(F.col("lag") == 1, F.col("corr"))).alias("corr_1"),
        F.max(F.when(F.col("lag") == 2, F.col("corr"))).alias("corr_2"),
    )


def _with_lags(fits: DataFrame, resid: DataFrame) -> DataFrame:
    lags = _lag_stats(resid)
    joined = fits.join(lags, list(SERIES), "left")

    def autocorr(k: int) -> Column:
        return F.when(F.col("n") > k, F.col(f"corr_{k}")).otherwise(F.lit(0.0))

    return joined.withColumns({"autocorr_1": autocorr(1), "autocorr_2": autocorr(2)})


def step_volatility(features: DataFrame) -> DataFrame:
    """Population deviation of year-to-year yield changes; NULL under 2 points."""
    points = series_points(features)
    fits = series_fits(points)
    joined = _with_lags(fits, positioned_residuals(points, fits))
    return joined.select(*SERIES, "step_std")


def autocorrelation(features: DataFrame) -> DataFrame:
    """Lag-1 and lag-2 correlation of yield with itself; 0 when the series is too short."""
    points = series_points(features)
    fits = series_fits(points)
    joined = _with_lags(fits, positioned_residuals(points, fits))
    return joined.select(*SERIES, "autocorr_1", "autocorr_2")


def _residual_spread(resid: DataFrame) -> DataFrame:
    return resid.groupBy(*SERIES).agg(F.stddev_pop("residual").alias("residual_std"))


def series_variability(features: DataFrame) -> DataFrame:
    """Population deviation of yield, of production and of the line residual."""
    points = series_points(features)
    fits = series_fits(points)
    spread = _residual_spread(residuals(points, fits))
    return fits.join(spread, list(SERIES), "left").select(
        *SERIES, "yield_std", "production_std", "residual_std"
    )


def season_effect(features: DataFrame) -> DataFrame:
    """Each season's mean yield minus the district's unweighted mean of its two
    season means; 0 for a district with one season."""
    means = (
        features.filter(F.col(spec.SEASON).isin(*spec.SEASONS))
        .groupBy(*SERIES)
        .agg(F.avg(spec.AVG_YIELD).alias("season_mean"))
    )
    # At most two rows per district reach this window.
    district = Window.partitionBy(spec.KEY)
    both = F.count(F.lit(1)).over(district) == 2
    effect = F.when(both, F.col("season_mean") - F.avg("season_mean").over(district)).otherwise(F.lit(0.0))
    return means.withColumn("effect", effect).select(*SERIES, "season_mean", "effect")


PROFILE_COLUMNS = (
    spec.KEY,
    spec.SEASON,
    "n",
    "first_year",
    "slope",
    "intercept",
    "trend_type",
    "yield_std",
    "production_std",
    "step_std",
    "residual_std",
    "autocorr_1",
    "autocorr_2",
    "season_effect",
    "major_sown_slope",
    "minor_sown_slope",
    "rainfed_sown_slope",
)


def series_profile_with_fits(features: DataFrame) -> DataFrame:
    """The profile with the quadratic coefficients kept, for forecasting."""
    return series_residuals_and_profile(features)[1]


def series_profile(features: DataFrame) -> DataFrame:
    """One row per series with everything a forecast reads about its history."""
    return series_profile_with_fits(features).select(*PROFILE_COLUMNS)


def series_residuals_and_profile(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The residual table and the profile built from one shared numbering."""
    points = series_points(features)
    fits = series_fits(points)
    resid = positioned_residuals(points, fits)
    profile = _with_lags(fits, resid).join(_residual_spread(resid), list(SERIES), "left")
    effects = season_effect(features).select(*SERIES, F.col("effect").alias("season_effect"))
    profile = profile.join(effects, list(SERIES), "left").withColumn(
        "season_effect", F.coalesce(F.col("season_effect"), F.lit(0.0))
    )
    return resid, profile.select(*PROFILE_COLUMNS, "c0", "c1", "c2")
