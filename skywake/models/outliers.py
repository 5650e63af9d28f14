"""Unsupervised outlier detection: score observations against per-class motion baselines."""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywake.functions import alias_columns
from skywake.models.registry import ModelRegistry, create_scratch_registry
from skywake.models.training import finite_abs, compute_roc_auc, get_latest_labels
from skywake.operators.running import with_group_position
from skywake.plans.features import FEATURE_KEY, MOTION_FEATURES, to_features
from skywake.plans.transform import read_observations
from skywake.sources.dataset import read_table
from skywake.sources.scratch import materialize

# Fraction of values in each tail that is excluded from a feature's normal range.
TAIL_FRACTION = 0.1

# Flag the top 1 in N observations.
FLAG_ONE_IN = 100

_QUANTILE_ACCURACY = 500


@dataclass(frozen=True)
class MotionNorms:
    """The median and spread of each motion feature: one row per class, plus an overall row.

    Both statistics are quantile-based, so they are robust to outliers in the training data. Scores
    are negative log-likelihoods (up to a constant) under independent Cauchy distributions. Null
    features contribute 0.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls, features: DataFrame, tail_fraction: float = TAIL_FRACTION
    ) -> "MotionNorms":
        """Compute the statistics in a single pass over `features`."""

        def robust_stats(feature: str) -> Column:
            value = F.col(feature).cast("double")
            quantiles = F.percentile_approx(
                value, [tail_fraction, 0.5, 1 - tail_fraction], _QUANTILE_ACCURACY
            )
            spread = F.nullifzero((quantiles[2] - quantiles[0]) / 2)
            return F.struct(*alias_columns(centre=quantiles[1], spread=spread)).alias(
                feature
            )

        def median_stats(feature: str) -> Column:
            stats = {
                stat: F.median(f"norms.{feature}.{stat}")
                for stat in ("centre", "spread")
            }
            return F.struct(*alias_columns(**stats)).alias(feature)

        norms = F.struct(*map(robust_stats, MOTION_FEATURES)).alias("norms")
        class_stats = features.groupBy("aircraft_type").agg(norms)
        # Each class has one row, so its median is a no-op; rollup adds the median across classes.
        medians = F.struct(*map(median_stats, MOTION_FEATURES)).alias("norms")
        return cls(materialize(class_stats.rollup("aircraft_type").agg(medians)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MotionNorms":
        """Load saved statistics from Parquet."""
        return cls(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the statistics to a new Parquet directory."""
        self.table.write.parquet(path)

    def score(self, features: DataFrame) -> DataFrame:
        """Add `score`, falling back to the overall statistics where a class has none.

        The statistics are broadcast, since the class lookup limits them to a few rows.
        """
        overall_stats = (
            self.table.filter(F.isnull("aircraft_type")).select("norms.*").first()
        )

        def score_feature(feature: str) -> Column:
            centre, spread = (
                F.coalesce(
                    f"norms.{feature}.{stat}",
                    F.lit(overall_stats[feature][stat] if overall_stats else None),
                    F.lit(default),
                )
                for stat, default in (("centre", 0.0), ("spread", 1.0))
            )
            return F.zeroifnull(
                F.log1p(finite_abs((F.col(feature) - centre) / spread) ** 2)
            )

        score = reduce(operator.add, map(score_feature, MOTION_FEATURES))
        with_norms = features.join(F.broadcast(self.table), "aircraft_type", "left")
        return with_norms.select(*features.columns, score.alias("score"))


def flag_top_scores(scored: DataFrame, one_in: int = FLAG_ONE_IN) -> DataFrame:
    """Add `flagged`, true for exactly the top 1 / `one_in` of each class by score, rounded up.

    An approximate quantile with a safety margin prefilters candidates. Only these are ranked to
    find each class's cutoff row, which every row is then compared against. Thresholds and cutoffs
    have one row per class and are broadcast, so most rows are never shuffled.
    """
    threshold = F.percentile_approx("score", max(0.0, 1 - 2 / one_in), 10 * one_in)
    class_thresholds = scored.groupBy("aircraft_type").agg(
        *alias_columns(threshold=threshold, places=F.ceil(F.count("*") / one_in))
    )
    sort_key = F.struct((-F.col("score")).alias("descending"), *FEATURE_KEY)
    candidates = (
        scored.join(F.broadcast(class_thresholds), "aircraft_type")
        .filter("score >= threshold")
        .select("aircraft_type", "places", sort_key.alias("last_flagged"))
    )
    ranked = with_group_position(candidates, ["aircraft_type"], ["last_flagged"])
    cutoffs = ranked.filter("position = places - 1")
    return scored.join(F.broadcast(cutoffs), "aircraft_type").select(
        *scored.columns, (sort_key <= F.col("last_flagged")).alias("flagged")
    )


def score_motion(
    observations: DataFrame, reviews: DataFrame, registry: ModelRegistry
) -> DataFrame:
    """Fit and register the model, then score and flag all rows. Reviews are for evaluation only."""
    features = materialize(to_features(observations))
    model = MotionNorms.fit(features)
    scored = model.score(features).select(*FEATURE_KEY, "aircraft_type", "score")
    roc_auc = compute_roc_auc(
        scored.join(get_latest_labels(reviews), list(FEATURE_KEY)), "score"
    )
    registry.add(
        model, {"inputs": MOTION_FEATURES, "tail": TAIL_FRACTION}, {"roc_area": roc_auc}
    )
    return flag_top_scores(scored)


def score_with_saved(observations: DataFrame, model_path: str) -> DataFrame:
    """Score new observations with a saved `MotionNorms` model."""
    model = MotionNorms.load(observations.sparkSession, model_path)
    return model.score(to_features(observations)).select(
        *FEATURE_KEY, "aircraft_type", "score"
    )


def motion_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a motion anomaly score for each observation, flagging the top 1% of each class."""
    reviews = read_table(spark, data_dir, "anomaly_reviews")
    return score_motion(
        read_observations(spark, data_dir), reviews, create_scratch_registry(spark)
    )
