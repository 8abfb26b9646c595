"""Multi-year forecasts for a table of forecast requests.

Every step of a forecast restarts from the request's own inputs, so no step
depends on the one before except for the reported change.  The whole horizon
is therefore one set of column expressions over (request, step) rows:

1. attach the request's series profile (or cold-start values) with one join;
2. expand each request into steps 0..horizon, step 0 being the base year;
3. move the supplied areas along their historical drift (with seeded noise);
4. score every step with both models in a single pass;
5. add trend, cycle, season and random adjustments, then bands and changes.

Random terms are normal draws from a hash of (seed, request, step, term), so
results do not depend on partitioning, and ``noise_scale=0`` puts every draw at
its mean, which gives the expected path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import hash_normal, round_half_even, trunc_double
from harvestpanel.operators.features import request_key
from harvestpanel.operators.model import Bundle, predict
from harvestpanel.operators.scenarios import completed_requests
from harvestpanel.operators.series import cycle_effects, series_residuals_and_profile

PROFILE_LOOKUP_COLUMNS = (
    "request_id",
    "has_history",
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
SOWN_SLOPES = ("major_sown_slope", "minor_sown_slope", "rainfed_sown_slope")
STEP_YEAR = "step_year"
COMPONENTS = ("trend", "cyclical", "seasonal", "autocorr", "weather", "longterm")


def series_history(features: DataFrame) -> DataFrame:
    """Per series: the profile, the quadratic coefficients and the cycle effects
    as a small map keyed by ``cycle_length * 100 + phase``."""
    resid, profile = series_residuals_and_profile(features)
    cycles = cycle_effects(resid).groupBy(spec.KEY, spec.SEASON).agg(
        # At most 25 (length, phase) entries per series.
        F.map_from_entries(
            F.collect_list(F.struct((F.col("cycle_length") * 100 + F.col("phase")).alias("k"), F.col("effect")))
        ).alias("cycle_map")
    )
    return profile.join(cycles, [spec.KEY, spec.SEASON], "left")


def profiled_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Requests with their series profile, matched on the upper-cased district
    and the exact season, or cold-start values when there is no history."""
    hist = history.select(
        F.col(spec.KEY).alias("_series_key"),
        F.col(spec.SEASON).alias("_series_season"),
        *[F.col(c) for c in history.columns if c not in (spec.KEY, spec.SEASON)],
    ).withColumn("_matched", F.lit(True))
    keyed = requests.withColumn("_request_key", request_key(F.col(spec.KEY)))
    joined = keyed.join(
        hist,
        (keyed["_request_key"] == hist["_series_key"]) & (keyed[spec.SEASON] == hist["_series_season"]),
        "left",
    )
    has = F.coalesce(F.col("_matched"), F.lit(False))
    cold = {
        name: F.when(has, F.col(name)).otherwise(F.lit(value))
        for name, value in spec.COLD_START.items()
    }
    cold["n"] = cold["n"].cast("long")
    return joined.withColumns({"has_history": has, **cold}).drop(
        "_request_key", "_series_key", "_series_season", "_matched"
    )


def profile_lookup(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Each forecast request with its series profile or the cold-start profile."""
    return profiled_requests(requests, series_history(features)).select(*PROFILE_LOOKUP_COLUMNS)


def forecast_horizon(requests: DataFrame) -> DataFrame:
    """One row per request and future step 1..horizon, with its year."""
    steps = F.when(F.col("horizon") >= 1, F.sequence(F.lit(1), F.col("horizon")))
    return requests.select(
        "request_id", F.explode(steps).alias("step"), F.col(spec.YEAR)
    ).select("request_id", F.col("step").cast("int"), (F.col(spec.YEAR) + F.col("step")).cast("int").alias("year"))


def history_slice(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Every history row of each request's series: district upper-cased, season exact."""
    hist = features.select(
        F.col(spec.KEY).alias("_series_key"),
        F.col(spec.SEASON).alias("_series_season"),
        spec.YEAR,
        spec.AVG_YIELD,
        spec.PRODUCTION,
    )
    keyed = requests.select(
        "request_id", request_key(F.col(spec.KEY)).alias("_request_key"), F.col(spec.SEASON).alias("_req_season")
    )
    joined = keyed.join(
        hist, (keyed["_request_key"] == hist["_series_key"]) & (keyed["_req_season"] == hist["_series_season"]), "inner"
    )
    return joined.select("request_id", spec.YEAR, spec.AVG_YIELD, spec.PRODUCTION)


# --------------------------------------------------------------------- steps


def _draw(seed: int, name: str) -> Column:
    return hash_normal(seed, F.col("request_id"), F.col("step"), F.lit(name))


def expand_steps(profiled: DataFrame) -> DataFrame:
    """Steps 0..max(horizon, 0) per request; step 0 is the base year."""
    steps = F.sequence(F.lit(0), F.greatest(F.col("horizon"), F.lit(0)))
    expanded = profiled.withColumn("step", F.explode(steps))
    # Column names are case-insensitive, so the step's year must not be called "year".
    return expanded.withColumns(
        {"step": F.col("step").cast("int"), STEP_YEAR: (F.col(spec.YEAR) + F.col("step")).cast("int")}
    )


def noise_terms(steps: DataFrame, noise_scale: float = 1.0, seed: int = spec.SEED) -> DataFrame:
    """The random variations of each step: input drift noise, the shared area
    factor, per-scheme harvest efficiencies and the yield noise terms."""
    k = F.lit(float(noise_scale))
    low, high = spec.AREA_FACTOR_BOUNDS
    e_low, e_high = spec.EFFICIENCY_BOUNDS
    terms = {
        f"drift_{name}": k * _draw(seed, f"drift_{name}") for name in ("major", "minor", "rainfed")
    }
    terms["area_factor"] = F.least(
        F.greatest(F.lit(1.0) + k * F.lit(spec.AREA_FACTOR_STD) * _draw(seed, "area"), F.lit(low)), F.lit(high)
    )
    for name, (mean, sd) in zip(("major", "minor", "rainfed"), spec.PROJECTED_EFFICIENCY):
        e = F.lit(mean) + k * F.lit(sd) * _draw(seed, f"efficiency_{name}")
        terms[f"{name}_efficiency"] = F.least(F.greatest(e, F.lit(e_low)), F.lit(e_high))
    for name in ("autocorr", "weather", "longterm"):
        terms[f"z_{name}"] = k * _draw(seed, name)
    return steps.withColumns(terms)


def project_inputs(steps: DataFrame) -> DataFrame:
    """Areas used at each step (columns ``proj_<area>``); step 0 keeps the request's own.

    Each stage is a named column, so later stages refer to it instead of
    repeating its expression.
    """
    i = F.col("step").cast("double")
    base = F.col("step") == 0
    sown = {}
    for area, slope, name in zip(spec.SOWN, SOWN_SLOPES, ("major", "minor", "rainfed")):
        x, b = F.col(area), F.coalesce(F.col(slope), F.lit(0.0))
        spread = F.when(b != 0, F.abs(b) * 0.5).otherwise(F.abs(x) * 0.02)
        drifted = trunc_double(F.greatest(x + b * i + spread * F.col(f"drift_{name}"), F.lit(0.0)))
        moved = F.when(F.col("has_history"), drifted).otherwise(x)
        # greatest() skips NULL, so an area that was not supplied is kept NULL explicitly.
        projected = F.when(x.isNotNull(), trunc_double(moved * F.col("area_factor")))
        sown[f"proj_{area}"] = F.when(base, x).otherwise(projected)
    steps = steps.withColumns(sown)
    harvested = {}
    for area, crop, name in zip(spec.SOWN, spec.HARVESTED, ("major", "minor", "rainfed")):
        both = F.col(area).isNotNull() & F.col(crop).isNotNull()
        value = trunc_double(F.col(f"proj_{area}") * F.col(f"{name}_efficiency"))
        harvested[f"_new_{crop}"] = F.when(~base & both, value)
    steps = steps.withColumns(harvested)
    sown_total = sum(F.coalesce(F.col(f"proj_{a}"), F.lit(0.0)) for a in spec.SOWN)
    new_total = sum(F.coalesce(F.col(f"_new_{c}"), F.lit(0.0)) for c in spec.HARVESTED)
    totals = {
        f"proj_{spec.TOTAL_SOWN}": F.when(base | F.col(spec.TOTAL_SOWN).isNull(), F.col(spec.TOTAL_SOWN)).otherwise(
            sown_total
        ),
        f"proj_{spec.TOTAL_HARVESTED}": F.when(
            base | F.col(spec.TOTAL_HARVESTED).isNull(), F.col(spec.TOTAL_HARVESTED)
        ).otherwise(new_total),
        **{f"proj_{c}": F.coalesce(F.col(f"_new_{c}"), F.col(c)) for c in spec.HARVESTED},
    }
    return steps.withColumns(totals).drop(*[f"_new_{c}" for c in spec.HARVESTED])


def adjustments(steps: DataFrame) -> DataFrame:
    """History-based yield adjustments of each step and their total."""
    i = F.col("step").cast("double")
    t = (F.col(STEP_YEAR) - F.lit(spec.ORIGIN_YEAR)).cast("double")
    curve = F.col("c0") + F.col("c1") * t + F.col("c2") * t * t
    base_line = F.col("intercept") + F.col("slope") * F.col(spec.YEAR).cast("double")
    trend = F.when(F.col("trend_type") == "polynomial", curve - base_line).otherwise(F.col("slope") * i)
    effects = F.filter(
        F.transform(
            F.array(*[F.lit(L) for L in spec.CYCLE_LENGTHS]),
            lambda L: F.try_element_at(
                F.col("cycle_map"), L * 100 + F.pmod(F.col(STEP_YEAR) - F.col("first_year"), L)
            ),
        ),
        lambda e: e.isNotNull(),
    )
    steps = steps.withColumn("_effects", effects)
    total_effect = F.aggregate(F.col("_effects"), F.lit(0.0), lambda acc, e: acc + e)
    cyclical = F.when(F.size("_effects") > 0, total_effect / F.size("_effects"))
    sd = F.coalesce(F.col("step_std"), F.lit(0.0))
    r1 = F.coalesce(F.col("autocorr_1"), F.lit(0.0))
    r2 = F.coalesce(F.col("autocorr_2"), F.lit(0.0))
    autocorr = (
        F.when(F.col("step") == 1, r1 * F.lit(0.3) * sd * F.col("z_autocorr"))
        .when(F.col("step") == 2, r2 * F.lit(0.2) * sd * F.col("z_autocorr"))
        .otherwise(r1 * F.lit(0.5) * F.lit(0.1) * sd * F.col("z_autocorr"))
    )
    weather = F.lit(0.3) * F.coalesce(F.col("residual_std"), F.lit(0.0)) * F.col("z_weather")
    longterm = F.lit(0.1) * F.coalesce(F.col("yield_std"), F.lit(0.0)) * F.col("z_longterm")
    parts = {
        "trend": F.coalesce(trend, F.lit(0.0)),
        "cyclical": F.coalesce(cyclical, F.lit(0.0)),
        "seasonal": F.lit(0.1) * F.coalesce(F.col("season_effect"), F.lit(0.0)),
        "autocorr": autocorr,
        "weather": weather,
        "longterm": longterm,
    }
    with_parts = steps.withColumns(parts).drop("_effects")
    return with_parts.withColumn(
        "total_adjustment",
        F.col("trend") + F.col("cyclical") + F.col("seasonal") + F.col("autocorr") + F.col("weather") + F.col("longterm"),
    )


def _score_steps(bundle: Bundle, steps: DataFrame) -> DataFrame:
    """Score every step's projected areas at its own year, in one model pass.

    The step rows are scored as they are, with every column carried through,
    so the profile and projections are computed once and never joined back.
    """
    renamed = steps.withColumnsRenamed({spec.YEAR: "base_year", **{a: f"given_{a}" for a in spec.AREAS}})
    as_requests = renamed.withColumns(
        {spec.YEAR: F.col(STEP_YEAR), **{a: F.col(f"proj_{a}") for a in spec.AREAS}}
    )
    scored = predict(bundle, as_requests, list(renamed.columns))
    return scored.withColumnsRenamed(
        {
            "base_year": spec.YEAR,
            **{f"given_{a}": a for a in spec.AREAS},
            "predicted_yield": "my",
            "predicted_production": "mp",
        }
    )


def forecast_steps(
    requests: DataFrame,
    features: DataFrame,
    bundle: Bundle,
    noise_scale: float = 1.0,
    seed: int = spec.SEED,
) -> DataFrame:
    """All forecast columns for steps 0..horizon of every request.

    Step 0 is the base-year prediction with the request's own areas; it
    carries no adjustment and serves as the baseline of step 1's change.
    """
    profiled = profiled_requests(requests, series_history(features))
    steps = adjustments(project_inputs(noise_terms(expand_steps(profiled), noise_scale, seed)))
    scored = _score_steps(bundle, steps)
    base = F.col("step") == 0
    y = F.when(base, F.col("my")).otherwise(F.greatest(F.lit(spec.MIN_FORECAST_YIELD), F.col("my") + F.col("total_adjustment")))
    p = F.when(base, F.col("mp")).otherwise(
        F.when(F.col("my") == 0, F.col("mp")).otherwise(F.col("mp") * F.col("y") / F.col("my"))
    )
    sized = scored.withColumn("y", y).withColumn("p", p)
    s = F.col("yield_std")
    h = F.lit(spec.BAND_Z) * s * (F.lit(0.2) + F.lit(0.05) * F.col("step").cast("double"))
    per_request = Window.partitionBy("request_id").orderBy("step")
    # Step 0 carries the base-year band; later steps widen with the step and
    # scale production with yield (their yield is at least 100, never 0).
    base_h = F.lit(spec.BAND_Z) * s * F.lit(0.2)
    return sized.withColumns(
        {
            "lower_yield": F.greatest(F.lit(0.0), F.col("y") - F.when(base, base_h).otherwise(h)),
            "upper_yield": F.col("y") + F.when(base, base_h).otherwise(h),
            "lower_production": F.when(base, F.greatest(F.lit(0.0), F.lit(0.8) * F.col("p"))).otherwise(
                F.greatest(F.lit(0.0), F.col("p") * (F.col("y") - h) / F.col("y"))
            ),
            "upper_production": F.when(base, F.lit(1.2) * F.col("p")).otherwise(F.col("p") * (F.col("y") + h) / F.col("y")),
            # A forecast has at most horizon + 1 rows in this window.
            "yield_change": F.col("y") - F.lag("y").over(per_request),
            "production_change": F.col("p") - F.lag("p").over(per_request),
        }
    )


def forecast_baseline(requests: DataFrame, features: DataFrame, bundle: Bundle) -> DataFrame:
    """Base-year prediction of each request and the band around it."""
    profiled = profiled_requests(requests, series_history(features))
    rows = profiled.select(
        "request_id", spec.KEY, spec.SEASON, spec.YEAR, *spec.AREAS, F.col("yield_std")
    )
    scored = predict(bundle, rows, ["request_id", "yield_std"])
    width = F.lit(spec.BAND_Z) * F.col("yield_std") * F.lit(0.2)
    my, mp = F.col("predicted_yield"), F.col("predicted_production")
    return scored.select(
        "request_id",
        my.alias("predicted_yield"),
        mp.alias("predicted_production"),
        F.greatest(F.lit(0.0), my - width).alias("lower_yield"),
        (my + width).alias("upper_yield"),
        F.greatest(F.lit(0.0), F.lit(0.8) * mp).alias("lower_production"),
        (F.lit(1.2) * mp).alias("upper_production"),
    )


def projected_inputs(requests: DataFrame, features: DataFrame) -> DataFrame:
    """Supplied areas moved along their drift for each future step, without noise."""
    profiled = profiled_requests(requests, series_history(features))
    steps = project_inputs(noise_terms(expand_steps(profiled), noise_scale=0.0))
    return steps.filter(F.col("step") >= 1).select(
        "request_id", "step", *[F.col(f"proj_{a}").alias(a) for a in spec.AREAS]
    )


def forecast_adjustments(requests: DataFrame, features: DataFrame) -> DataFrame:
    """The history-based yield adjustments of each future step, random terms at their mean."""
    profiled = profiled_requests(requests, series_history(features))
    steps = adjustments(noise_terms(expand_steps(profiled), noise_scale=0.0))
    return steps.filter(F.col("step") >= 1).select("request_id", "step", *COMPONENTS, "total_adjustment")


def _path(steps: DataFrame, *extra: Column) -> DataFrame:
    """The future steps with scores, bands and changes; extra columns follow the year."""
    return steps.filter(F.col("step") >= 1).select(
        "request_id",
        "step",
        F.col(STEP_YEAR).alias("year"),
        *extra,
        F.col("my").alias("base_prediction"),
        F.col("mp").alias("base_production"),
        F.col("y").alias("predicted_yield"),
        F.col("p").alias("predicted_production"),
        "lower_yield",
        "upper_yield",
        "lower_production",
        "upper_production",
        "yield_change",
        "production_change",
    )


def forecast_expected_path(requests: DataFrame, features: DataFrame, bundle: Bundle) -> DataFrame:
    """Forecast of every future step with random terms at their mean."""
    return _path(forecast_steps(requests, features, bundle, noise_scale=0.0))


def forecast_from_history(requests: DataFrame, features: DataFrame, bundle: Bundle, defaults: DataFrame) -> DataFrame:
    """The expected path of requests after their areas are completed from district history.

    A request needs no more than a district, season, year and horizon.  The
    completed totals are given beside each step, before they are projected.
    """
    steps = forecast_steps(completed_requests(requests, defaults), features, bundle, noise_scale=0.0)
    totals = {"total_sown": spec.TOTAL_SOWN, "total_harvested": spec.TOTAL_HARVESTED}
    return _path(steps, *[F.col(area).cast("long").alias(name) for name, area in totals.items()])


def batch_forecast(
    requests: DataFrame, features: DataFrame, bundle: Bundle, noise_scale: float = 1.0, seed: int = spec.SEED
) -> DataFrame:
    """The full forecast: one row per request and future step with nested
    bands, inputs used, components and historical context."""
    steps = forecast_steps(requests, features, bundle, noise_scale, seed)
    scheme_eff = F.when(
        F.col(f"proj_{spec.TOTAL_SOWN}") > 0,
        F.coalesce(F.col(f"proj_{spec.TOTAL_HARVESTED}"), F.lit(0.0)) / F.col(f"proj_{spec.TOTAL_SOWN}"),
    ).otherwise(F.lit(spec.REQUEST_RATIO_DEFAULTS[0]))
    return steps.filter(F.col("step") >= 1).select(
        "request_id",
        "step",
        F.col(STEP_YEAR).alias("year"),
        F.col("y").alias("predicted_yield"),
        F.col("p").alias("predicted_production"),
        F.col("yield_change").alias("yield_change_from_previous"),
        F.col("production_change").alias("production_change_from_previous"),
        F.struct("lower_yield", "upper_yield", "lower_production", "upper_production").alias("confidence_interval"),
        F.struct(*[F.col(f"proj_{a}").alias(a) for a in spec.AREAS], scheme_eff.alias(spec.EFFICIENCY)).alias(
            "parameters_used"
        ),
        F.struct(F.col("my").alias("base_prediction"), *COMPONENTS, "total_adjustment").alias("components"),
        F.struct(
            F.col("n").cast("int").alias("years_of_data"),
            F.col("yield_std").alias("historical_std"),
            F.col("slope").alias("trend_slope"),
            F.col("autocorr_1").alias("autocorr_1yr"),
            F.col("trend_type"),
        ).alias("historical_context"),
    )


def forecast_noise(requests: DataFrame, noise_scale: float = 1.0, seed: int = spec.SEED) -> DataFrame:
    """The random draws of every future step, before they are scaled by the profile."""
    steps = noise_terms(expand_steps(requests), noise_scale, seed).filter(F.col("step") >= 1)
    return steps.select(
        "request_id",
        "step",
        "drift_major",
        "drift_minor",
        "drift_rainfed",
        "area_factor",
        "major_efficiency",
        "minor_efficiency",
        "rainfed_efficiency",
        F.col("z_autocorr").alias("autocorr_draw"),
        F.col("z_weather").alias("weather_draw"),
        F.col("z_longterm").alias("longterm_draw"),
    )


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Per request: mean yearly change, lowest and highest yield, and their spread in percent."""
    agg = forecast.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("steps"),
        F.avg("yield_change_from_previous").alias("mean_yearly_change"),
        F.min("predicted_yield").alias("min_yield"),
        F.max("predicted_yield").alias("max_yield"),
    )
    spread = F.when(
        F.col("min_yield") > 0, (F.col("max_yield") - F.col("min_yield")) / F.col("min_yield") * F.lit(100.0)
    )
    return agg.withColumn("yield_range_pct", spread)


def _signed(col: Column) -> Column:
    rounded = round_half_even(col, 1) + F.lit(0.0)  # turns -0.0 into 0.0
    return F.concat(F.when(rounded >= 0, F.lit("+")).otherwise(F.lit("")), F.format_string("%.1f", rounded))


def district_history(requests: DataFrame, features: DataFrame) -> DataFrame:
    """The feature rows of every requested district, whatever season and year the requests name."""
    wanted = requests.select(F.upper(spec.KEY).alias(spec.KEY)).distinct()
    return features.join(wanted, spec.KEY, "left_semi").select(spec.KEY, spec.SEASON, spec.YEAR, spec.AVG_YIELD, spec.PRODUCTION)


def forecast_table(baseline: DataFrame, forecast: DataFrame, requests: DataFrame) -> DataFrame:
    """Display rows per request: the base year, then each forecast year with
    yield to one decimal, production with thousands separators and a signed change."""
    base = baseline.join(requests.select("request_id", spec.YEAR), "request_id").select(
        "request_id",
        F.lit(0).alias("row"),
        F.col(spec.YEAR).alias("year"),
        F.col("predicted_yield"),
        F.col("predicted_production"),
        F.lit("Baseline").alias("change"),
    )
    future = forecast.select(
        "request_id",
        F.col("step").alias("row"),
        "year",
        "predicted_yield",
        "predicted_production",
        _signed(F.col("yield_change_from_previous")).alias("change"),
    )
    rows = base.unionByName(future)
    return rows.select(
        "request_id",
        F.col("row").cast("int"),
        F.col("year").cast("int"),
        F.format_string("%.1f", round_half_even(F.col("predicted_yield"), 1)).alias("yield"),
        F.format_number(F.rint(F.col("predicted_production")), 0).alias("production"),
        "change",
    )


def forecast_components(forecast: DataFrame) -> DataFrame:
    """The first step's eight components per request, as (component, value) rows."""
    first = forecast.filter(F.col("step") == 1).select("request_id", "components.*")
    names = ["base_prediction", *COMPONENTS, "total_adjustment"]
    return first.unpivot("request_id", names, "component", "value")
