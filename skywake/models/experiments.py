"""Compare anomaly models on versioned feature sets, log every trial, and register the best."""

import json
from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.models.anomalies import (
    ANOMALY_INPUTS,
    RANDOM_FOREST_PARAMS,
    SavedClassifier,
    build_anomaly_features,
    fit_binary_classifier,
    with_anomaly_probability,
)
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import is_held_out, compute_roc_auc, get_latest_labels
from skywake.plans.features import FEATURE_KEY, MOTION_FEATURES
from skywake.plans.transform import read_observations
from skywake.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, schema
from skywake.session import run_concurrently
from skywake.sources.dataset import read_table
from skywake.sources.runs import RunStore, write_run
from skywake.sources.scratch import materialize

FEATURE_SETS = {"motion": MOTION_FEATURES, "motion_and_context": ANOMALY_INPUTS}

ALGORITHMS = {
    "logistic_regression": LogisticRegression,
    "random_forest": RandomForestClassifier,
}
CANDIDATE_MODELS = (
    ("logistic_regression", {"regParam": 0.01, "maxIter": 20}),
    ("random_forest", {**RANDOM_FOREST_PARAMS, "maxDepth": 3}),
    ("random_forest", RANDOM_FOREST_PARAMS),
)

TRIAL_SCHEMA = schema(
    trial=INT,
    feature_set=STRING,
    data_version=STRING,
    algorithm=STRING,
    settings=STRING,
    training_rows=LONG,
    validation_roc_area=DOUBLE,
    held_out_roc_area=DOUBLE,
    is_best=BOOLEAN,
)


class FeatureVersion(NamedTuple):
    """A stored feature run, versioned by content hash. `reviewed` has `label` and split `part`."""

    feature_set: str
    inputs: Sequence[str]
    data_version: str
    reviewed: DataFrame


def fingerprint(df: DataFrame) -> str:
    """Return an order-independent content hash of a DataFrame. Rows must be distinct."""
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    digest = df.agg(F.bit_xor(F.xxhash64(*hash_inputs))).first()[0] or 0
    return f"{digest % 2**64:016x}"


def run_experiments(
    features: DataFrame,
    reviews: DataFrame,
    registry: ModelRegistry,
    feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS,
    candidates: Sequence[tuple[str, Mapping]] = CANDIDATE_MODELS,
) -> DataFrame:
    """Evaluate every candidate model on every feature set and return the logged trials.

    Each feature set is stored under its content hash, so unchanged data keeps its version and is
    not rewritten. Data is split by aircraft: 50% for training, 25% for validation (model
    selection), and 25% held out for an evaluation that is independent of that selection.
    """
    spark = features.sparkSession
    features, labels = materialize(features), get_latest_labels(reviews)
    version_jobs = [
        partial(_create_feature_version, features, labels, registry, *item)
        for item in feature_sets.items()
    ]
    versions = run_concurrently(spark, *version_jobs)
    trial_jobs = [
        partial(_run_trial, version, *candidate)
        for version in versions
        for candidate in candidates
    ]
    models, trials = zip(*run_concurrently(spark, *trial_jobs))

    best_idx = max(
        range(len(trials)), key=lambda i: trials[i]["validation_roc_area"] or 0
    )
    metrics = {
        name: value
        for name, value in trials[best_idx].items()
        if name.endswith("roc_area")
    }
    settings = {
        name: value for name, value in trials[best_idx].items() if name not in metrics
    }
    settings["inputs"] = feature_sets[settings["feature_set"]]
    classifier = models[best_idx] and SavedClassifier(
        models[best_idx], settings["inputs"]
    )
    registry.add(classifier, settings, metrics)

    rows = [
        {"trial": i + 1, **trial, "is_best": i == best_idx}
        for i, trial in enumerate(trials)
    ]
    return write_run(
        spark.createDataFrame(rows, TRIAL_SCHEMA).repartition(1),
        f"{registry.path}/trials",
    )


def _create_feature_version(
    features: DataFrame,
    labels: DataFrame,
    registry: ModelRegistry,
    name: str,
    inputs: Sequence[str],
) -> FeatureVersion:
    selected = features.select(*FEATURE_KEY, *inputs)
    data_version = fingerprint(selected)
    store = RunStore(
        selected.sparkSession, f"{registry.path}/features/{name}", selected.schema
    )
    labelled = store.read_run(store.write(selected, label=data_version)).join(
        labels, list(FEATURE_KEY)
    )
    split_name = (
        F.when(is_held_out("aircraft_id"), "held_out")
        .when(F.substring("aircraft_id", -1, 1).isin(*"4567"), "validation")
        .otherwise("training")
    )
    split_df = materialize(labelled.withColumn("part", split_name))
    return FeatureVersion(name, inputs, data_version, split_df)


def _run_trial(
    version: FeatureVersion, algorithm: str, settings: Mapping
) -> tuple[Model | None, dict]:
    train_df = version.reviewed.filter("part = 'training'")
    model = fit_binary_classifier(
        ALGORITHMS[algorithm](**settings), train_df, version.inputs
    )
    scored = with_anomaly_probability(version.reviewed, model, version.inputs)
    metrics = {
        f"{split}_roc_area": compute_roc_auc(
            scored.filter(F.col("part") == split), "probability"
        )
        for split in ("validation", "held_out")
    }
    return model, {
        "feature_set": version.feature_set,
        "data_version": version.data_version,
        "algorithm": algorithm,
        "settings": json.dumps(dict(settings)),
        "training_rows": train_df.count(),
        **metrics,
    }


def anomaly_model_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run anomaly experiments on validated contacts; return data version and metrics per trial."""
    features = build_anomaly_features(read_observations(spark, data_dir))
    reviews = read_table(spark, data_dir, "anomaly_reviews")
    return run_experiments(features, reviews, create_scratch_registry(spark))
