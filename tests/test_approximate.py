"""The inverted-file search finds at least 95% of exact winners and tiers, and never a wrong distance."""

import numpy as np
import pytest
from oracle import data_dir
from pyspark.sql import functions as F
from crosswalk.operators import similarity as sim
from crosswalk.plans import matching
from crosswalk.sources.tables import read_table


@pytest.mark.parametrize("size", ["odd", "sf0.01", "sf0.1"])
def test_winners_and_scores_mostly_agree(spark, size):
    v = read_table(spark, data_dir(size), "profile_vectors")
    exact = matching.best_per_anchor(v).select("master_id", "platform", F.col("distance").alias("de")).persist()
    found = matching.approximate_best_per_anchor(v).select("master_id", "platform", F.col("distance").alias("da"))
    rows = exact.join(found, ["master_id", "platform"], "full").collect()
    assert all(r.de is not None and (r.da is None or r.da >= r.de - 1e-12) for r in rows)
    assert sum(r.da is not None and r.da - r.de <= 1e-9 for r in rows) >= 0.95 * len(rows)
    tiers = matching.master_records(v).select("master_id", F.col("confidence_score").alias("exact"))
    both = tiers.join(matching.approximate_master_records(v), "master_id", "full").collect()
    assert sum(r.exact == r.confidence_score for r in both) >= 0.95 * len(both)


def test_blocking_recall_counts_add_up(spark):
    out = {r.platform: r for r in matching.blocking_recall(read_table(spark, data_dir("sf0.01"), "profile_vectors")).collect()}
    per = [r for p, r in out.items() if p != "all"]
    assert sum(r.exact_winners for r in per) == out["all"].exact_winners
    assert sum(r.found for r in per) == out["all"].found
    assert all(0.0 <= r.recall <= 1.0 for r in out.values())


def test_anchors_are_copied_for_blocks_and_not_for_probed_cells(spark, monkeypatch):
    sent = []
    score = sim._score_tiles
    monkeypatch.setattr(sim, "_score_tiles", lambda anchors, *rest: sent.append(anchors.count()) or score(anchors, *rest))
    v = read_table(spark, data_dir("sf0.01"), "profile_vectors")
    matching.approximate_best_per_anchor(v, probes=10).count()
    assert sent == [matching.distinct_anchors(v).count()]


@pytest.mark.parametrize("cells", [0, 20])
def test_nearest_rows_match_brute_force(cells):
    rng = np.random.default_rng(cells)
    x, q = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (rng.normal(size=(n, 8)) for n in (900, 120)))
    x[450:] = x[:450]  # ties
    platform = np.sort(rng.integers(0, 4, len(x)))
    cell, asked = rng.integers(0, max(cells, 1), len(x)), rng.random((len(q), max(cells, 1))) < 0.4
    d = np.round(np.maximum(0, 1 - q @ x.T), 9)
    d = np.where(asked[:, cell], d, np.inf) if cells else d
    want = {(i, int(p[d[i, p].argmin()])) for i in range(len(q)) for p in (np.flatnonzero(platform == k) for k in range(4)) if d[i, p].min() < np.inf}
    found = sim.nearest_rows(q, x, platform, *((cell, lambda some: asked[(some @ q.T).argmax(axis=1)]) if cells else ()))
    assert {(int(i), int(j)) for rows, cols, _ in found for i, j in zip(rows, cols)} == want
