"""Clustering jobs against brute-force NumPy versions and the k-means laws."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from rewardseg.plans import clustering as jobs
from tests.conftest import data_dir

FEATURES = jobs.FEATURES


@pytest.fixture(scope="module")
def raw(spark):
    rows = jobs.cluster_features(spark, data_dir("sf0.01")).collect()
    ids = np.array([r.user_id for r in rows], dtype=np.int64)
    x = np.array([[np.nan if r[f] is None else r[f] for f in FEATURES] for r in rows], dtype=float)
    return ids, x


def standardize(x: np.ndarray) -> np.ndarray:
    means = np.nanmean(x, axis=0)
    filled = np.where(np.isnan(x), means, x)
    std = filled.std(axis=0)
    const = filled.min(axis=0) == filled.max(axis=0)
    z = (filled - means) / np.where(const, 1.0, std)
    z[:, const] = 0.0
    return z


def fixed_start(ids: np.ndarray, z: np.ndarray, k=5, rounds=10):
    order = sorted(range(len(ids)), key=lambda i: hashlib.md5(str(ids[i]).encode()).hexdigest())
    centres, seen = [], set()
    for i in order:
        key = tuple(z[i])
        if key not in seen:
            seen.add(key)
            centres.append(z[i].copy())
            if len(centres) == k:
                break
    centres = np.array(centres)

    def assign(c):
        d = np.round(np.sqrt(((z[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)), 9)
        return d.argmin(axis=1)

    for _ in range(rounds):
        labels = assign(centres)
        for j in range(k):
            if (labels == j).any():
                centres[j] = z[labels == j].mean(axis=0)
    return assign(centres), centres


def brute_silhouette(z: np.ndarray, labels: np.ndarray) -> float:
    d = np.sqrt(((z[:, None, :] - z[None, :, :]) ** 2).sum(axis=2))
    scores = []
    for i in range(len(z)):
        own = labels == labels[i]
        n_own = own.sum()
        if n_own == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (n_own - 1)
        b = min(d[i, labels == c].mean() for c in set(labels.tolist()) if c != labels[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(scores))


def test_standardization_matches_numpy(spark, raw):
    ids, x = raw
    got = {r.user_id: [r[f] for f in FEATURES] for r in jobs.feature_standardization(spark, data_dir("sf0.01")).collect()}
    z = standardize(x)
    for i, uid in enumerate(ids):
        assert np.allclose(got[int(uid)], z[i], rtol=1e-9, atol=1e-9)


def test_fixed_start_matches_numpy(spark, raw):
    ids, x = raw
    labels_np, centres_np = fixed_start(ids, standardize(x))
    got = {r.user_id: r.cluster for r in jobs.kmeans_fixed_start(spark, data_dir("sf0.01")).collect()}
    assert [got[int(u)] for u in ids] == labels_np.tolist()
    centres = sorted(jobs.cluster_centers(spark, data_dir("sf0.01")).collect(), key=lambda r: r.cluster)
    assert np.allclose([[r[f] for f in FEATURES] for r in centres], centres_np, rtol=1e-9, atol=1e-12)
    sizes = {r.cluster: r.users for r in jobs.cluster_sizes(spark, data_dir("sf0.01")).collect()}
    assert sizes == {int(c): int((labels_np == c).sum()) for c in set(labels_np.tolist())}


def test_exact_silhouette_matches_brute_force(spark, raw):
    ids, x = raw
    labels_np, _ = fixed_start(ids, standardize(x))
    row = jobs.silhouette_exact(spark, data_dir("sf0.01")).first()
    assert row.users == len(ids)
    assert math.isclose(row.silhouette, brute_silhouette(standardize(x), labels_np), rel_tol=1e-9)


def test_mllib_clusters_satisfy_nearest_mean_law(spark, raw):
    ids, x = raw
    z = standardize(x)
    got = {r.user_id: r.cluster for r in jobs.kmeans_clusters(spark, data_dir("sf0.01")).collect()}
    labels = np.array([got[int(u)] for u in ids])
    assert len(set(labels.tolist())) >= 2
    means = {c: z[labels == c].mean(axis=0) for c in set(labels.tolist())}
    for i in range(len(z)):
        own = np.linalg.norm(z[i] - means[labels[i]])
        nearest = min(np.linalg.norm(z[i] - m) for m in means.values())
        assert own <= nearest * (1 + 1e-6) + 1e-12


def test_cluster_segmentation_labels(spark):
    rows = jobs.cluster_segmentation(spark, data_dir("sf0.01")).collect()
    labels = {r.assigned_segment for r in rows}
    assert labels <= {f"Cluster {i}" for i in range(1, 6)} and len(labels) >= 2
    assert len(rows) == len({r.user_id for r in rows})


def test_comparison_margins(spark):
    table = jobs.segmentation_comparison(spark, data_dir("sf0.01")).collect()
    from rewardseg.plans import batch

    rule_counts = {r.assigned_segment: r["count"] for r in batch.segment_counts(spark, data_dir("sf0.01")).collect()}
    by_rule = {}
    for r in table:
        by_rule[r.segment_fuzzy] = by_rule.get(r.segment_fuzzy, 0) + r["count"]
    assert by_rule == rule_counts
