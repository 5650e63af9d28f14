import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skywake import schemas
from skywake.definitions import get_definition
from skywake.models.anomalies import (
    build_anomaly_features,
    classify_anomalies,
    classify_with_saved,
)
from skywake.models.classes import infer_classes
from skywake.models.experiments import CANDIDATE_MODELS, fingerprint, run_experiments
from skywake.models.forecast import backtest
from skywake.models.outliers import score_motion, score_with_saved
from skywake.models.profiles import PROFILE_INPUTS, cluster_flights
from skywake.models.registry import ModelRegistry
from skywake.models.routes import find_unusual_routes, unusual_routes
from skywake.models.scoring import score_landed_files, score_new_snapshots
from skywake.models.training import is_held_out, get_latest_labels
from skywake.plans.transform import read_observations, deduplicate_contacts
from skywake.plans.validate import validate_snapshots
from skywake.sources.dataset import read_table
from tests import golden
from tests.compare import assert_same_rows, run_sql
from tests.rows import (
    timestamp_at,
    column,
    make_contact,
    contacts,
    make_df,
    make_landed_files_df,
    make_observations_df,
    records,
)

KEY_COLUMNS = ["aircraft_id", "observed_at"]


@pytest.fixture
def registry(spark, tmp_path):
    return ModelRegistry(spark, str(tmp_path / "registry"))


@pytest.fixture
def observed(spark, medium_data):
    return read_observations(spark, medium_data)


@pytest.fixture
def reviews(spark, medium_data):
    return read_table(spark, medium_data, "anomaly_reviews")


def get_latest_quality_metrics(registry):
    return json.loads(column(registry.records(), "quality", "run_id")[-1])


def roc_area(rows, score_column):
    positives, negatives = (
        [row[score_column] for row in rows if row["label"] is label]
        for label in (True, False)
    )
    return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2


def assert_top_percent_flagged(scored_df):
    rows = sorted(records(scored_df, *KEY_COLUMNS), key=lambda row: -row["score"])
    assert all(math.isfinite(row["score"]) for row in rows)
    for aircraft_type in {row["aircraft_type"] for row in rows}:
        flags = [
            row["flagged"] for row in rows if row["aircraft_type"] == aircraft_type
        ]
        assert flags == [rank < len(flags) / 100 for rank in range(len(flags))]


def test_label_comes_from_latest_non_null_review(spark):
    review_values = [(1, 5, True), (3, 9, False), (2, 9, True), (4, 20, None)]
    rows = [
        dict(
            review_id=n,
            acft_id="ab0001",
            observed_at=timestamp_at(0),
            reviewed_at=timestamp_at(t),
            is_anomaly=label,
        )
        for n, t, label in review_values
    ]
    assert column(get_latest_labels(make_df(spark, rows, schemas.REVIEW)), "label") == [
        False
    ]


def test_motion_scores_rank_anomalies_higher(observed, reviews, registry):
    scored_df = score_motion(observed, reviews, registry)
    assert_top_percent_flagged(scored_df)
    auc = roc_area(
        records(scored_df.join(get_latest_labels(reviews), KEY_COLUMNS)), "score"
    )
    assert auc >= 0.75 and get_latest_quality_metrics(registry)[
        "roc_area"
    ] == pytest.approx(auc)

    rescored_df = score_with_saved(observed, registry.latest_model_path())
    assert_same_rows(rescored_df, scored_df.drop("flagged"))


def test_score_ties_are_broken_by_aircraft_id_and_time(
    spark, reviews, registry, scattered
):
    rows = [make_contact(f"ab000{n % 3}", n) for n in range(401)]
    rows.append(make_contact("ab0009", 0, type_code="U2"))
    scored_df = score_motion(make_observations_df(spark, rows), reviews, registry)
    assert scored_df.count() == len(rows)
    assert_top_percent_flagged(scored_df)


def test_classifier_generalizes_to_held_out_aircraft(observed, reviews, registry):
    result_df = classify_anomalies(observed, reviews, registry)
    auc = roc_area(records(result_df.where("held_out")), "probability")
    assert auc >= 0.75 and get_latest_quality_metrics(registry)[
        "held_out_roc_area"
    ] == pytest.approx(auc)

    probabilities_df = result_df.select(*KEY_COLUMNS, "probability")
    assert_same_rows(
        classify_with_saved(observed, registry.latest_model_path()), probabilities_df
    )

    retrained_df = classify_anomalies(
        observed, reviews.where(~is_held_out("acft_id")), registry
    )
    assert_same_rows(retrained_df.select(probabilities_df.columns), probabilities_df)


@pytest.mark.parametrize(
    ("verdict", "expected"), [(None, 0.5), (False, 0.0), (True, 1.0)]
)
def test_classifier_handles_zero_or_one_label(spark, registry, verdict, expected):
    review = dict(
        review_id=1, acft_id="ab000f", observed_at=timestamp_at(0), is_anomaly=verdict
    )
    df = make_observations_df(
        spark, [make_contact("ab000f", 0), make_contact("ab0000", 0)]
    )
    result_df = classify_anomalies(
        df, make_df(spark, [review], schemas.REVIEW), registry
    )
    assert column(result_df, "probability") == [expected] * 2


def test_aircraft_classes_are_inferred_from_flight_features(observed, registry):
    rows = records(infer_classes(observed, registry))
    held_out_rows = [
        row for row in rows if row["held_out"] and row["known_class"] != "unknown"
    ]
    accuracy = np.mean(
        [row["known_class"] == row["predicted_class"] for row in held_out_rows]
    )
    assert (
        len(rows)
        == observed.where("NOT on_ground").select("acft_id").distinct().count()
    )
    assert (
        accuracy >= 0.6
        and get_latest_quality_metrics(registry)["held_out_accuracy"] == accuracy
    )


@pytest.mark.parametrize(
    ("type_code", "expected"), [("F16", "fighter"), ("ZZZZ", "unknown")]
)
def test_only_trained_classes_are_predicted(spark, registry, type_code, expected):
    rows = [
        make_contact("ab000f", 0),
        make_contact("ab000f", 9, type_code=type_code, on_ground=True),
        make_contact("ab0000", 0, type_code="H60", gs=90.0),
        make_contact("ab000e", 0, type_code="C17", on_ground=True),
    ]
    predictions_df = infer_classes(make_observations_df(spark, rows), registry)
    assert column(predictions_df, "predicted_class") == [expected] * 2


def test_profile_clusters_are_compact_and_converged(observed, registry):
    result = cluster_flights(observed, registry).toArrow().to_pandas()
    features = result[list(PROFILE_INPUTS)]
    standardized = (features - features.mean()) / features.std(ddof=0)
    centroids = standardized.groupby(result["profile"]).mean().to_numpy()
    sq_distances = ((standardized.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(result)), result["profile"]]

    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert assigned_sq_distances.sum() <= 0.5 * standardized.size
    assert (
        len(
            PipelineModel.load(registry.latest_model_path()).stages[-1].clusterCenters()
        )
        == 6
    )


@pytest.mark.parametrize("flights", [0, 1, 3])
def test_identical_flights_get_same_profile(spark, registry, flights):
    rows = [
        make_contact(f"ab000{n}", t, alt_baro=1, gs=1.0)
        for n in range(flights)
        for t in range(5)
    ]
    assert (
        column(cluster_flights(make_observations_df(spark, rows), registry), "profile")
        == [0] * flights
    )


def test_forecast_beats_mean_baseline_without_data_leakage(observed, registry):
    result_df = backtest(observed, registry)
    metrics = get_latest_quality_metrics(registry)
    assert metrics["forecast_error"] <= 0.9 * metrics["plain_mean_error"]

    test_df = observed.where(
        F.col("observed_at") >= min(column(result_df, "hour_start"))
    )
    extra_aircraft_df = test_df.withColumn("acft_id", F.concat("acft_id", F.lit("x")))
    doubled_df = backtest(observed.unionByName(extra_aircraft_df), registry)
    assert_same_rows(
        doubled_df, result_df.withColumn("aircraft", 2 * F.col("aircraft"))
    )


def test_forecast_is_zero_without_history(spark, registry):
    df = make_observations_df(
        spark, [make_contact("ab0001", 3600), make_contact("ab0001", 3601)]
    )
    result = records(backtest(df, registry), "hour_start")
    assert [row["aircraft"] for row in result] == [0, 1] + [0] * 22
    assert {row["forecast"] for row in result} == {0}


def test_routes_are_ranked_by_deviation_within_aircraft_class(spark, tmp_path):
    def make_flight(acft_id, day, lat, type_code="C17"):
        return [
            make_contact(
                acft_id, day * 86400 + 60 * n, lat=lat, lon=n / 10, type_code=type_code
            )
            for n in range(30)
        ]

    rows = [row for n in range(8) for row in make_flight(f"ab000{n}", n, 40.1)]
    rows += (
        make_flight("cd0001", 0, 40.6)
        + make_flight("cd0002", 0, 60.1)
        + make_flight("cd0002", 1, 60.1)
    )
    rows += make_flight("ef0001", 0, 60.1, "H60") + make_flight(
        "ef0002", 0, 60.1, "H60"
    )
    ranked_df = find_unusual_routes(make_observations_df(spark, rows), str(tmp_path))

    transports = records(ranked_df.where("aircraft_type = 'transport'"), "class_rank")
    assert [row["acft_id"] for row in transports[:3]] == ["cd0002", "cd0002", "cd0001"]
    assert [row["off_route_share"] for row in transports] == [1] * 3 + [0] * 8


def test_every_edge_case_flight_gets_route_score(spark, awkward_data):
    scored_df = unusual_routes(spark, awkward_data).where(
        "score >= 0 AND NOT isnan(score)"
    )
    columns = ["acft_id", "started_at", "observations"]
    flights = run_sql(awkward_data, get_definition("flight_sessions"))
    assert_same_rows(scored_df.select(columns), flights.select(columns))


def test_experiments_select_trial_with_best_validation_auc(
    spark, observed, reviews, registry
):
    trials = records(
        run_experiments(build_anomaly_features(observed), reviews, registry)
    )
    (best_trial,) = [trial for trial in trials if trial["is_best"]]

    assert (
        len(trials) == 2 * len(CANDIDATE_MODELS)
        and len({t["data_version"] for t in trials}) == 2
    )
    assert best_trial["validation_roc_area"] == max(
        trial["validation_roc_area"] for trial in trials
    )
    assert (
        get_latest_quality_metrics(registry)["held_out_roc_area"]
        == best_trial["held_out_roc_area"]
        >= 0.75
    )
    features_df = spark.read.parquet(
        f"{registry.path}/features/{best_trial['feature_set']}"
    ).drop("run_id")
    assert fingerprint(features_df.repartition(3)) == best_trial["data_version"]
    assert fingerprint(features_df.fillna(0)) != best_trial["data_version"]


def test_best_trial_scores_new_files_with_custom_model_and_features(
    spark, observed, reviews, registry, tmp_path
):
    feature_columns = ["climb_rate", "gap_s"]
    run_experiments(
        build_anomaly_features(observed),
        reviews,
        registry,
        {"few": feature_columns},
        CANDIDATE_MODELS[:1],
    )
    files_df = make_landed_files_df(spark, golden.SNAPSHOT_FILES)
    history_df = contacts(spark, [])
    scores = records(
        score_landed_files(files_df, history_df, registry, str(tmp_path), golden.AS_OF)
    )
    assert len(scores) == 9 and len({row["probability"] for row in scores}) > 1
    assert {row["model_version"] for row in scores} == {
        registry.records().first().run_id
    }


def test_new_rows_with_altitude_mismatch_score_higher(spark, medium_data):
    new_df = deduplicate_contacts(
        validate_snapshots(spark, medium_data).withColumn("run_id", F.lit(""))
    )
    altitude_mismatch = (F.abs(F.col("alt_baro") - F.col("geom_alt")) > 2000).alias(
        "label"
    )
    labeled_df = new_df.select(
        F.col("acft_id").alias("aircraft_id"), "observed_at", altitude_mismatch
    )
    rows = records(
        score_new_snapshots(spark, medium_data).join(labeled_df, KEY_COLUMNS, "full")
    )
    assert len(rows) == labeled_df.count() and all(
        0 <= row["probability"] <= 1 for row in rows
    )
    assert roc_area(rows, "probability") >= 0.75
