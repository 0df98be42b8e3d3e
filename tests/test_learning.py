"""Models: held-out accuracy of the classifier and the shape of clusters and similar sets."""

from __future__ import annotations

from collections import Counter

import pytest

from exemeta import jobs
from exemeta.session import pin
from tests import brute


def auc(pairs) -> float:
    """Area under the ROC curve of (label, score) pairs, ties counted half."""
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_classifier_scores_held_out_fifth_well(spark, tables, scale):
    folder = tables(scale)
    rows = jobs.train_malware_classifier(spark, folder).collect()
    listed = {r["path"] for r in brute.read(folder, "object_listing") if brute.label(r["path"]) is not None}
    assert 0.1 * len(listed) < len(rows) < 0.35 * len(listed)
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    assert auc([(r["label"], r["score"]) for r in rows]) >= 0.80
    again = {r["path"]: r["score"] for r in jobs.train_malware_classifier(spark, folder).collect()}
    assert again == {r["path"]: r["score"] for r in rows}


def test_unclassed_scores_depend_on_content_only(spark, tables):
    folder = tables("sf0.01")
    rows = {r["path"]: r["score"] for r in jobs.score_unclassed_objects(spark, folder).collect()}
    store = {r["path"]: r["content"] for r in brute.read(folder, "store_objects")}
    unclassed = {p for p in store if brute.label(p) is None}
    assert set(rows) == unclassed
    by_content = {}
    for p, s in rows.items():
        by_content.setdefault(store[p], set()).add(round(s, 12))
    assert all(len(v) == 1 for v in by_content.values())


def test_clusters_cover_images_with_imports(spark, tables):
    folder = tables("sf0.01")
    rows = jobs.cluster_import_profiles(spark, folder).collect()
    with_imports = {i.path for i in brute.class_ok(folder) if i.d["imports"]}
    assert {r["path"] for r in rows} == with_imports
    sizes = Counter(r["cluster"] for r in rows)
    assert all(r["cluster_images"] == sizes[r["cluster"]] for r in rows)


def test_similar_sets_group_identical_imports(spark, tables):
    folder = tables("sf0.01")
    rows = jobs.similar_import_sets(spark, folder).collect()
    by_set = Counter(r["set_id"] for r in rows)
    assert all(r["same_set_images"] == by_set[r["set_id"]] - 1 for r in rows)
    assert all(r["similar_sets"] >= 0 and (r["nearest_distance"] is None or r["nearest_distance"] <= 0.2)
               for r in rows)
