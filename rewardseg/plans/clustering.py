"""End-to-end clustering jobs over a folder of raw tables.

The feature table (six behaviour features per active cohort user) is the
output of a multi-join aggregation, and k-means reads it once per round. It is
therefore written to the shared checkpoint folder once, standardized, and
written again; every later round scans that small table instead of
recomputing the joins, and a lost executor costs a re-read, not a recompute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rewardseg.operators import clustering, features, reports
from rewardseg.operators.cohort import active_cohort
from rewardseg.operators.rules import reward_detail
from rewardseg.plans import batch
from rewardseg.settings import DEFAULT_MIN_SESSIONS, DEFAULT_SINCE, materialize, scratch_path
from rewardseg.sources import files, tables

FEATURES = features.FEATURES
K = 5
SEED = 42


def _raw_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables.load_tables(spark, tables_dir)
    return features.cluster_features(t, DEFAULT_SINCE, DEFAULT_MIN_SESSIONS, FEATURES)


def _standardized(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = materialize(_raw_features(spark, tables_dir), "cluster_features")
    return materialize(features.standardize(raw, FEATURES), "standardized_features")


def cluster_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six clustering features per cohort user, NULLs kept."""
    return _raw_features(spark, tables_dir)


def feature_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clustering features with NULLs replaced by the feature mean."""
    raw = materialize(_raw_features(spark, tables_dir))
    return features.impute_mean(raw, FEATURES)


def feature_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imputed clustering features as population z-scores."""
    return _standardized(spark, tables_dir)


def feature_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per feature and equal-width bin (10 bins), before imputation."""
    return features.feature_histograms(materialize(_raw_features(spark, tables_dir)), FEATURES, 10)


def feature_pair_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per feature pair and grid cell (10 x 10 bins), before imputation."""
    return features.feature_pair_density(materialize(_raw_features(spark, tables_dir)), FEATURES, 10)


# ------------------------------------------------------- MLlib k-means


def kmeans_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort users in five k-means clusters (seed 42, up to 300 iterations)."""
    labels, _ = clustering.kmeans_assign(_standardized(spark, tables_dir), FEATURES, K, SEED, 300)
    return labels


def cluster_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, assigned_segment)`` with labels ``Cluster 1`` .. ``Cluster 5``."""
    labels = kmeans_clusters(spark, tables_dir)
    return labels.select("user_id", clustering.cluster_label("cluster").alias("assigned_segment"))


def cluster_segmentation(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Cluster segmentation saved as CSV (replacing earlier output) and read back."""
    path = output or scratch_path(spark, "cluster_segmentation")
    files.write_segmentation(cluster_segments(spark, tables_dir), path)
    return files.read_segmentation(spark, path)


def segmentation_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cross-tabulation of cluster labels against rule segments, both read from CSV."""
    rule_path = scratch_path(spark, "rule_segmentation")
    cluster_path = scratch_path(spark, "cluster_segmentation")
    batch.rule_segmentation(spark, tables_dir, rule_path)
    cluster_segmentation(spark, tables_dir, cluster_path)
    fuzzy = files.read_segmentation(spark, rule_path)
    kmeans = files.read_segmentation(spark, cluster_path)
    aligned = reports.align_segmentations(kmeans, fuzzy, ("_kmeans", "_fuzzy"))
    return reports.segment_contingency(aligned, "segment_kmeans", "segment_fuzzy")


# ------------------------------------------------ fixed-start k-means


def _fixed_start(spark: SparkSession, tables_dir: str):
    std = _standardized(spark, tables_dir)
    labels, centres = clustering.kmeans_fixed_start(std, FEATURES, K, rounds=10, decimals=9)
    return std, labels, centres


def kmeans_fixed_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reproducible k-means: MD5-ordered start, 10 rounds, final assignment."""
    _, labels, _ = _fixed_start(spark, tables_dir)
    return labels


def cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five fixed-start centres in standardized units."""
    _, _, centres = _fixed_start(spark, tables_dir)
    return clustering.centres_frame(spark, FEATURES, centres)


def cluster_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per non-empty fixed-start cluster."""
    _, labels, _ = _fixed_start(spark, tables_dir)
    return clustering.cluster_sizes(labels)


def cluster_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fixed-start cluster: size and mean raw (unimputed) feature values."""
    _, labels, _ = _fixed_start(spark, tables_dir)
    return clustering.cluster_feature_means(labels, _raw_features(spark, tables_dir), FEATURES)


def cluster_scoring(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Place users with 1 to 7 sessions since the cutoff in the clusters of the cohort.

    The cohort's clustering is saved at ``output`` (by default a new folder
    under the checkpoint folder), and the users are scored from there.
    """
    raw = materialize(_raw_features(spark, tables_dir), "cluster_features")
    fit = features.scaling(raw, FEATURES)
    std = materialize(raw.withColumns(features.scaled(fit)), "standardized_features")
    _, centres = clustering.kmeans_fixed_start(std, FEATURES, K, rounds=10, decimals=9)
    path = output or scratch_path(spark, "clustering")
    clustering.save_fit(spark, fit, centres, path)

    t = tables.load_tables(spark, tables_dir)
    others = active_cohort(t.sessions, DEFAULT_SINCE, 1).where(F.col("session_count") < DEFAULT_MIN_SESSIONS)
    metrics = features.reward_and_feature_metrics(reward_detail(t, DEFAULT_SINCE, cohort=others))
    return clustering.score_users(features.select_features(metrics), *clustering.load_fit(spark, path))


def cluster_count_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare fixed-start clusterings of the cohort into 2 to 10 groups."""
    return clustering.compare_cluster_counts(_standardized(spark, tables_dir), FEATURES)


def _labeled(std: DataFrame, labels: DataFrame) -> DataFrame:
    return std.join(labels, "user_id")


def silhouette_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean Euclidean silhouette of the fixed-start clustering over all cohort users."""
    std, labels, _ = _fixed_start(spark, tables_dir)
    labeled = materialize(_labeled(std, labels), "labeled_features")
    return clustering.silhouette_exact(labeled, FEATURES)


def silhouette_sampled(spark: SparkSession, tables_dir: str, sample_size: int = 10_000) -> DataFrame:
    """Silhouette of the fixed-start clustering from a hash sample scored against all users."""
    std, labels, _ = _fixed_start(spark, tables_dir)
    labeled = materialize(_labeled(std, labels), "labeled_features")
    return clustering.silhouette_sampled(labeled, FEATURES, sample_size)


# ------------------------------------------------------- rule profiles


def segment_feature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rule segment: size and mean unimputed clustering features."""
    segments = batch.rule_segments(spark, tables_dir)
    return reports.segment_feature_means(segments, _raw_features(spark, tables_dir)).orderBy(
        F.desc("users"), "assigned_segment"
    )
