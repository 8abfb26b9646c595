"""Yield and production models: split, training, scoring and the saved bundle.

Yield is learnt by a random forest and production by gradient-boosted trees,
both from MLlib, on thirteen standardised inputs.  District codes and the
scaler are fitted afresh on every training run with plain DataFrame
aggregates, and the training rows are cached once for both fits.

A bundle is saved as a new version folder holding both models, the scaler, the
district codes, the feature order and the per-district statistics; a small
manifest written last marks the version complete.  Loading picks the newest
complete version, so a save that failed half-way is never read.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel import spec
from harvestpanel.functions.columns import hash_uniform
from harvestpanel.functions.positions import ordered_position
from harvestpanel.operators import features as feat
from harvestpanel.operators.anomaly import metrics_of
from harvestpanel.operators.stats import key_stats
from harvestpanel.session import ensure_checkpoint_dir
from harvestpanel.sources import snapshots

ROW_ID = (spec.KEY, spec.SEASON, spec.YEAR)
ROWS_PER_FIT_PARTITION = 500_000


@dataclass(frozen=True)
class TrainConfig:
    """Model settings; the defaults are the production settings."""

    forest_trees: int = 100
    forest_depth: int = 10
    boost_rounds: int = 100
    boost_depth: int = 6
    boost_rate: float = 0.1
    min_leaf_rows: int = 2
    seed: int = spec.SEED
    test_fraction: float = spec.TEST_FRACTION


@dataclass
class Bundle:
    """A trained pair of models with everything needed to score new rows."""

    yield_model: RandomForestRegressionModel
    production_model: GBTRegressionModel
    scaler: dict[str, tuple[float, float]]
    codes: DataFrame
    key_stats: DataFrame
    feature_order: tuple[str, ...] = spec.MODEL_FEATURES
    train_rows: int = 0
    test_rows: int = 0
    config: TrainConfig = field(default_factory=TrainConfig)


def train_test_split(matrix: DataFrame, seed: int = spec.SEED, fraction: float = spec.TEST_FRACTION) -> DataFrame:
    """Add ``in_test``, true for about ``fraction`` of the rows.

    The draw hashes the seed, the row's contents and its occurrence number
    among identical rows, so it does not depend on partitioning or on the run,
    and copies of a row are drawn independently.
    """
    content = list(matrix.columns)
    numbered = ordered_position(matrix, content, [], name="_occurrence")
    u = hash_uniform(seed, *content, "_occurrence")
    return numbered.withColumn("in_test", u < F.lit(float(fraction))).drop("_occurrence")


def fit_scaler(matrix: DataFrame) -> dict[str, tuple[float, float]]:
    """Mean and scale per input; thirteen rows reach the driver."""
    rows = feat.standard_scale(matrix).collect()
    return {r["feature"]: (float(r["mean"]), float(r["scale"])) for r in rows}


def assemble(df: DataFrame, scaler: dict[str, tuple[float, float]], keep: list[str]) -> DataFrame:
    """Scale the thirteen inputs and pack them into the ``features`` vector."""
    scaled = df.select(*keep, *feat.scaled_columns(scaler))
    assembler = VectorAssembler(inputCols=list(spec.MODEL_FEATURES), outputCol="features")
    return assembler.transform(scaled).select(*keep, "features")


def _forest(config: TrainConfig) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features",
        labelCol=spec.AVG_YIELD,
        predictionCol="pred_yield",
        numTrees=config.forest_trees,
        maxDepth=config.forest_depth,
        minInstancesPerNode=config.min_leaf_rows,
        featureSubsetStrategy="all",
        seed=config.seed,
        # Deep trees: cache node ids and let each pass grow more nodes.
        cacheNodeIds=True,
        maxMemoryInMB=1024,
    )


def _boosted(config: TrainConfig) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features",
        labelCol=spec.PRODUCTION,
        predictionCol="pred_production",
        maxIter=config.boost_rounds,
        maxDepth=config.boost_depth,
        stepSize=config.boost_rate,
        minInstancesPerNode=config.min_leaf_rows,
        lossType="squared",
        seed=config.seed,
        # Shallow trees grow faster without the node id cache; the checkpoints
        # every 10 rounds keep the lineage of the boosting loop short.
        cacheNodeIds=False,
        checkpointInterval=10,
    )


@dataclass
class TrainingRun:
    bundle: Bundle
    split: DataFrame  # assembled rows with in_test

    def test_predictions(self) -> DataFrame:
        test = self.split.filter("in_test")
        scored = self.bundle.production_model.transform(self.bundle.yield_model.transform(test))
        return scored.select(*ROW_ID, *spec.TARGETS, "pred_yield", "pred_production")


def prepare_training(features: DataFrame, config: TrainConfig = TrainConfig()):
    """Codes, unscaled matrix, scaler and split rows for one training run."""
    codes = feat.encode_keys(features)
    matrix = feat.model_feature_matrix(features, codes)
    scaler = fit_scaler(matrix)
    split = train_test_split(matrix, config.seed, config.test_fraction)
    assembled = assemble(split, scaler, [*ROW_ID, *spec.TARGETS, "in_test"])
    return codes, scaler, assembled


def fit_partitions(count: int, cores: int) -> int:
    """Partitions of the training rows: none holds too many, and every core has equally many.

    MLlib passes over all rows hundreds of times, so a last round of tasks on few cores would cost as often.
    """
    return cores * max(1, math.ceil(count / (cores * ROWS_PER_FIT_PARTITION)))


def _fit_rows(assembled: DataFrame, count: int, config: TrainConfig, for_forest: bool = True) -> DataFrame:
    """The training rows, cached.

    A forest's split statistics are far larger than a processor's cache.  Rows
    that share a leaf of one plain tree mostly share nodes of the forest's trees
    too; kept side by side, they update statistics that are still at hand.
    """
    rows = assembled.filter(~F.col("in_test"))
    parts = fit_partitions(count, assembled.sparkSession.sparkContext.defaultParallelism)
    if for_forest:
        tree = DecisionTreeRegressor(
            featuresCol="features",
            labelCol=spec.AVG_YIELD,
            predictionCol="_mean",
            leafCol="_leaf",
            maxDepth=config.forest_depth,
            minInstancesPerNode=config.min_leaf_rows,
            seed=config.seed,
        )
        placed = tree.fit(rows).transform(rows).repartition(parts)
        rows = placed.sortWithinPartitions("_leaf").drop("_mean", "_leaf")
    else:
        rows = rows.repartition(parts)
    return rows.persist(StorageLevel.MEMORY_AND_DISK)


def held_out_predictions(features: DataFrame, target: str, config: TrainConfig = TrainConfig()) -> DataFrame:
    """Fit only the model of ``target`` and give its ``predicted`` beside the ``actual`` value of each held-out row."""
    ensure_checkpoint_dir(features.sparkSession)
    _, _, assembled = prepare_training(features, config)
    learner, column = (_forest(config), "pred_yield") if target == spec.AVG_YIELD else (_boosted(config), "pred_production")
    fit_rows = _fit_rows(assembled, features.count(), config, for_forest=target == spec.AVG_YIELD)
    fitted = learner.fit(fit_rows)
    fit_rows.unpersist()
    scored = fitted.transform(assembled.filter("in_test"))
    return scored.select(*ROW_ID, F.col(target).alias("actual"), F.col(column).alias("predicted"))


def train(features: DataFrame, config: TrainConfig = TrainConfig()) -> TrainingRun:
    """Fit codes, scaler and both models on the feature table."""
    ensure_checkpoint_dir(features.sparkSession)
    codes, scaler, assembled = prepare_training(features, config)
    assembled = assembled.persist(StorageLevel.MEMORY_AND_DISK)
    counts = {r["in_test"]: r["count"] for r in assembled.groupBy("in_test").count().collect()}
    fit_rows = _fit_rows(assembled, counts.get(False, 0), config)
    forest = _forest(config).fit(fit_rows)
    boosted = _boosted(config).fit(fit_rows)
    fit_rows.unpersist()
    bundle = Bundle(
        yield_model=forest,
        production_model=boosted,
        scaler=scaler,
        codes=codes,
        key_stats=key_stats(features),
        train_rows=int(counts.get(False, 0)),
        test_rows=int(counts.get(True, 0)),
        config=config,
    )
    return TrainingRun(bundle, assembled)


def training_metrics(run: TrainingRun) -> DataFrame:
    """Per target: train and test row counts and hold-out MAE, RMSE and R squared."""
    scored = run.test_predictions()
    pairs = scored.select(
        F.explode(
            F.array(
                F.struct(F.lit("yield").alias("target"), F.col(spec.AVG_YIELD).alias("a"), F.col("pred_yield").alias("p")),
                F.struct(
                    F.lit("production").alias("target"),
                    F.col(spec.PRODUCTION).alias("a"),
                    F.col("pred_production").alias("p"),
                ),
            )
        ).alias("pair")
    ).select("pair.*")
    metrics = metrics_of(pairs, "target", "a", "p")
    return metrics.select(
        "target",
        F.lit(run.bundle.train_rows).cast("long").alias("train_rows"),
        F.col("n").cast("long").alias("test_rows"),
        "mae",
        "rmse",
        "r2",
    )


def predict_rows(bundle: Bundle, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows that already hold the thirteen unscaled inputs."""
    assembled = assemble(rows, bundle.scaler, list(dict.fromkeys(keep)))
    scored = bundle.production_model.transform(bundle.yield_model.transform(assembled))
    return scored.select(
        *dict.fromkeys(keep),
        F.greatest(F.col("pred_yield"), F.lit(0.0)).alias("predicted_yield"),
        F.greatest(F.col("pred_production"), F.lit(0.0)).alias("predicted_production"),
    )


def predict(bundle: Bundle | None, requests: DataFrame, carry: list[str]) -> DataFrame:
    """Both predictions, floored at 0, for each request row; ``carry`` columns kept."""
    if bundle is None:
        raise ValueError("no trained model bundle: train or load one before scoring")
    return predict_rows(bundle, feat.request_model_inputs(requests, bundle.codes, carry), carry)


def feature_importance(bundle: Bundle | None, spark: SparkSession) -> DataFrame:
    """Impurity importance of each input in each model: 26 rows, or none untrained."""
    schema = "model string, feature string, importance double"
    if bundle is None:
        return spark.createDataFrame([], schema)
    rows = []
    for name, model in (("yield", bundle.yield_model), ("production", bundle.production_model)):
        weights = model.featureImportances.toArray()
        total = float(weights.sum())
        for feature, w in zip(bundle.feature_order, weights):
            rows.append((name, feature, float(w) / total if total > 0 else 0.0))
    return spark.createDataFrame(rows, schema)


# ---------------------------------------------------------------- persistence


def save_bundle(bundle: Bundle | None, path: str, made_from: str = "") -> str:
    """Write the bundle as a new version under ``path``; returns the version folder.

    ``made_from`` may name the panel it was trained on, to tell later whether it is out of date.
    """
    if bundle is None:
        raise ValueError("nothing is trained: there is no bundle to save")
    spark = bundle.codes.sparkSession
    version, folder, created = snapshots.new_version(path)
    bundle.yield_model.write().save(f"{folder}/yield_model")
    bundle.production_model.write().save(f"{folder}/production_model")
    scaler_rows = [(f, i, *bundle.scaler[f]) for i, f in enumerate(bundle.feature_order)]
    spark.createDataFrame(scaler_rows, "feature string, position int, mean double, scale double").coalesce(
        1
    ).write.parquet(f"{folder}/scaler")
    bundle.codes.write.parquet(f"{folder}/codes")
    bundle.key_stats.write.parquet(f"{folder}/key_stats")
    details = json.dumps(
        {
            "feature_order": list(bundle.feature_order),
            "train_rows": bundle.train_rows,
            "test_rows": bundle.test_rows,
            "config": bundle.config.__dict__,
            "made_from": made_from,
        }
    )
    snapshots.commit(spark, path, version, created, details)
    return folder


_LOADED: dict[tuple[str, str, str], Bundle] = {}


def load_bundle(spark: SparkSession, path: str, use_cache: bool = True) -> Bundle:
    """The newest complete bundle saved under ``path``.

    Loaded bundles are remembered per application, path and version, unless ``use_cache`` is false.
    """
    entry = snapshots.latest(spark, path)
    if entry is None:
        raise FileNotFoundError(f"no complete model bundle at {path}")
    cache_key = (spark.sparkContext.applicationId, path, entry["version"])
    if use_cache and cache_key in _LOADED:
        return _LOADED[cache_key]
    folder = f"{path.rstrip('/')}/{entry['version']}"
    details = json.loads(entry["details"])
    scaler = {
        r["feature"]: (float(r["mean"]), float(r["scale"]))
        for r in spark.read.parquet(f"{folder}/scaler").collect()
    }
    bundle = Bundle(
        yield_model=RandomForestRegressionModel.load(f"{folder}/yield_model"),
        production_model=GBTRegressionModel.load(f"{folder}/production_model"),
        scaler=scaler,
        codes=spark.read.parquet(f"{folder}/codes"),
        key_stats=spark.read.parquet(f"{folder}/key_stats"),
        feature_order=tuple(details["feature_order"]),
        train_rows=int(details["train_rows"]),
        test_rows=int(details["test_rows"]),
        config=TrainConfig(**details["config"]),
    )
    if use_cache:
        _LOADED[cache_key] = bundle
    return bundle


def load_or_train(features: DataFrame, path: str, config: TrainConfig = TrainConfig()) -> tuple[Bundle, str]:
    """The bundle saved at ``path`` if one is complete, else a newly trained and saved one."""
    spark = features.sparkSession
    if snapshots.latest(spark, path) is not None:
        return load_bundle(spark, path), "loaded"
    run = train(features, config)
    save_bundle(run.bundle, path)
    return load_bundle(spark, path), "trained"
