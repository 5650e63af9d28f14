"""Compute features for newly landed snapshots and score them with a previously trained model."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake import schemas
from skywake.models.anomalies import (
    RANDOM_FOREST_PARAMS,
    SavedClassifier,
    build_anomaly_features,
    fit_binary_classifier,
    with_anomaly_probability,
)
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import is_held_out, compute_roc_auc, get_latest_labels
from skywake.operators.keys import without_crowds
from skywake.operators.timeline import TRACK_TIMELINE, find_required_slices
from skywake.plans.features import (
    FEATURE_KEY,
    FEATURE_LOOKBACK_ROWS,
    MOTION_FEATURES,
    to_features,
)
from skywake.plans.transform import (
    OBSERVATION_KEY,
    DEDUP_ORDER,
    deduplicate_slices_with_aggregates,
    deduplicate_contacts_by_slice,
    with_observed_at,
)
from skywake.plans.validate import ValidationStore, validate
from skywake.sources.dataset import (
    DATASET_AS_OF,
    read_contacts,
    read_landed,
    read_table,
)
from skywake.sources.landing import read_landing_folder
from skywake.sources.runs import RunStore, write_run
from skywake.sources.scratch import new_scratch_path, staged

# Sentinel that sorts after every real `run_id`.
_MAX_RUN_ID = chr(0x10FFFF)


def train_live_classifier(
    observations: DataFrame, reviews: DataFrame, registry: ModelRegistry
) -> None:
    """Train and register a random forest on the motion features, which need no lookahead."""
    with staged(
        to_features(observations).join(get_latest_labels(reviews), list(FEATURE_KEY))
    ) as labelled:
        is_test = is_held_out("aircraft_id")
        estimator = RandomForestClassifier(**RANDOM_FOREST_PARAMS)
        model = fit_binary_classifier(
            estimator, labelled.filter(~is_test), MOTION_FEATURES
        )
        predictions = with_anomaly_probability(
            labelled.filter(is_test), model, MOTION_FEATURES
        )
        metrics = {"held_out_roc_area": compute_roc_auc(predictions, "probability")}
    classifier = model and SavedClassifier(model, MOTION_FEATURES)
    registry.add(
        classifier, {"inputs": MOTION_FEATURES, **RANDOM_FOREST_PARAMS}, metrics
    )


def score_landed_files(
    landed: DataFrame,
    history: DataFrame,
    registry: ModelRegistry,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Validate landed files and write their `features/` and `scores/` runs under `output_dir`.

    `history` holds the earlier validated runs, which supply lookback rows. Scores come from the
    latest classifier in `registry`, whose run ID is stored in `model_version`. If no training run
    produced a model, every probability is 0.5. Raises FileNotFoundError if the registry is empty.
    """
    spark = landed.sparkSession
    version, model_path = registry.latest_fit()
    model, input_cols = (
        SavedClassifier.load(spark, model_path) if model_path else (None, ())
    )

    store = ValidationStore(spark, output_dir)
    new_contacts = store.validated.read_run(validate(landed, store, as_of).run)
    columns = list(dict.fromkeys([*schemas.FEATURES.names, *input_cols]))
    features = _write_new_features(
        new_contacts, history, columns, f"{output_dir}/features"
    )
    scores = with_anomaly_probability(features, model, input_cols).withColumn(
        "model_version", F.lit(version)
    )
    return write_run(scores, f"{output_dir}/scores")


def _write_new_features(
    new_contacts: DataFrame, history: DataFrame, columns: list[str], path: str
) -> DataFrame:
    """Write features for the keys in `new_contacts`, using only hours that may hold lag/lead rows.

    New keys are tracked with a flag column, so no task has to hold them in memory for a join.
    """
    is_new = F.col("run_id") == _MAX_RUN_ID
    contacts = with_observed_at(
        history.unionByName(new_contacts.withColumn("run_id", F.lit(_MAX_RUN_ID)))
    )
    sliced = TRACK_TIMELINE.sliced(
        without_crowds(contacts, ["run_id", *OBSERVATION_KEY], DEDUP_ORDER)
    )
    with staged(
        find_required_slices(contacts, is_new, behind=FEATURE_LOOKBACK_ROWS, ahead=1)
    ) as required_slices:
        pruned = sliced.join(
            required_slices, required_slices.columns, "left_semi"
        ).repartition(*required_slices.columns)
        features = build_anomaly_features(
            deduplicate_slices_with_aggregates(pruned, is_new=F.bool_or(is_new)),
            "is_new",
        )
        return write_run(features.filter("is_new").select(columns), path)


def score_folder(
    spark: SparkSession,
    landing_dir: str,
    validated_dir: str,
    model_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """Validate a landing folder and score it with the latest classifier in `model_dir`."""
    history = RunStore(spark, validated_dir, schemas.CONTACT).read()
    landed = read_landing_folder(spark, landing_dir)
    return score_landed_files(
        landed, history, ModelRegistry(spark, model_dir), output_dir, as_of
    )


def score_new_snapshots(
    spark: SparkSession, data_dir: str, as_of: datetime = DATASET_AS_OF
) -> DataFrame:
    """Train on the validated contacts; return the landed files' features and probabilities."""
    history = read_contacts(spark, data_dir)
    registry = create_scratch_registry(spark)
    reviews = read_table(spark, data_dir, "anomaly_reviews")
    train_live_classifier(deduplicate_contacts_by_slice(history), reviews, registry)
    landed = read_landed(spark, data_dir)
    output_dir = new_scratch_path(spark, "scored")
    return score_landed_files(landed, history, registry, output_dir, as_of).drop(
        "model_version"
    )
