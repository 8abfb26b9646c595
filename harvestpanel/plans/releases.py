"""Releases: the saved panel, models and outlook brought up to date together.

Each output is a published version whose manifest names the panel it was made from, by a
fingerprint that doesn't depend on row order.  What was made from the same panel is kept.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.operators import backtest, model
from harvestpanel.operators.features import build_feature_table
from harvestpanel.sources import panel_store, releases, snapshots


def fingerprint(rows: DataFrame) -> str:
    """A name for the multiset of rows: equal for equal rows in any order."""
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in rows.columns])  # hashes pass over NULL
    sums = [F.sum(F.xxhash64(F.lit(seed), missing, *rows.columns).cast("decimal(38,0)")) for seed in (0, 1)]
    return ":".join(str(x) for x in rows.agg(F.count("*"), *sums).first())


def _action(spark: SparkSession, path: str, made_from: str) -> str:
    entry = snapshots.latest(spark, path)
    if entry is None:
        return "built"
    return "kept" if made_from in (entry["details"], json_field(entry["details"], "made_from")) else "rebuilt"


def json_field(text: str, name: str) -> str | None:
    try:
        return json.loads(text).get(name)
    except (ValueError, AttributeError):
        return None


def refresh_release(landing: DataFrame, path: str, config: model.TrainConfig = model.TrainConfig()) -> DataFrame:
    """Bring ``panel``, ``models`` and ``outlook`` under ``path`` up to date with the season files.

    Gives each output's ``action`` (built, rebuilt or kept) and its rows.  A new
    version counts once it is complete, so a run that fails leaves the earlier
    outputs as they were, and the next one goes on from there.
    """
    spark = landing.sparkSession
    panel_path, models_path, outlook_path = (f"{path.rstrip('/')}/{x}" for x in ("panel", "models", "outlook"))
    fresh = releases.current_panel(landing).select(*spec.PANEL_COLUMNS).persist()
    made_from = fingerprint(fresh)
    actions = {name: _action(spark, f"{path.rstrip('/')}/{name}", made_from) for name in ("panel", "models", "outlook")}
    if actions["panel"] != "kept":
        panel_store.save_panel(fresh, panel_path, made_from)
    fresh.unpersist()
    panel = snapshots.read_published(spark, panel_path)
    if actions["models"] != "kept":
        model.save_bundle(model.train(build_feature_table(panel), config).bundle, models_path, made_from)
    bundle = model.load_bundle(spark, models_path)
    if actions["outlook"] != "kept":
        snapshots.publish_table(backtest.national_outlook(panel, bundle), outlook_path, made_from)
    rows = {"panel": panel.count(), "models": bundle.train_rows + bundle.test_rows, "outlook": snapshots.read_published(spark, outlook_path).count()}
    return spark.createDataFrame([(name, action, rows[name]) for name, action in actions.items()], "output string, action string, rows long")
