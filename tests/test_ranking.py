"""Exact rankings computed in buckets agree with brute force."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from stayline.config import ChurnConfig
from stayline.operators import ranking
from stayline.operators.ranking import average_precision, class_quotas, stratified_split, top_share_metrics

TEN = [(0.9, 1), (0.8, 0), (0.8, 1), (0.7, 0), (0.6, 1), (0.5, 0), (0.4, 0), (0.3, 0), (0.2, 0), (0.1, 0)]


def brute_ap(rows):
    pos = sum(y for _, y in rows)
    if pos == 0:
        return 0.0
    total = 0.0
    for s in sorted({s for s, _ in rows}, reverse=True):
        at = [y for x, y in rows if x == s]
        above = [y for x, y in rows if x >= s]
        total += sum(at) * sum(above) / len(above)
    return total / pos


def brute_top(rows, share):
    n = len(rows)
    k = max(math.floor(n * share), 1)
    cutoff = sorted((s for s, _ in rows), reverse=True)[min(k, n) - 1]
    flagged = [y for s, y in rows if s >= cutoff]
    pos = sum(y for _, y in rows)
    return k, cutoff, len(flagged), sum(flagged) / len(flagged), (sum(flagged) / pos if pos else 0.0)


def frame(spark, rows):
    return spark.createDataFrame(rows, "score double, churned long")


def test_worked_example(spark):
    ap = average_precision(frame(spark, TEN)).first()
    assert (ap.rows, ap.positives) == (10, 3)
    assert ap.pr_auc == pytest.approx((1 + 2 / 3 + 3 / 5) / 3)
    top = top_share_metrics(frame(spark, TEN), 0.2).first()
    assert (top.top_k, top.cutoff, top.flagged) == (2, 0.8, 3)
    assert top.precision_at_top_share == pytest.approx(2 / 3) and top.recall_at_top_share == pytest.approx(2 / 3)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_buckets_match_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(round(rng.random(), rng.choice([1, 2, 3])), int(rng.random() < 0.3)) for _ in range(700)]
    rows += [(0.5, 1)] * 50  # a heavily tied score
    ap = average_precision(frame(spark, rows), buckets=16).first()
    assert ap.pr_auc == pytest.approx(brute_ap(rows))
    top = top_share_metrics(frame(spark, rows), 0.2, buckets=16).first()
    k, cutoff, flagged, prec, rec = brute_top(rows, 0.2)
    assert (top.top_k, top.cutoff, top.flagged) == (k, cutoff, flagged)
    assert top.precision_at_top_share == pytest.approx(prec) and top.recall_at_top_share == pytest.approx(rec)


def test_no_positives_and_empty(spark):
    assert average_precision(frame(spark, [(0.2, 0), (0.4, 0)])).first().pr_auc == 0.0
    empty = average_precision(spark.createDataFrame([], "score double, churned long")).first()
    assert (empty.rows, empty.positives, empty.pr_auc) == (0, 0, 0.0)


def test_quotas():
    assert class_quotas({0: 8, 1: 2}, 0.25) == {0: 2, 1: 1}
    assert class_quotas({0: 7, 1: 5}, 0.25) == {0: 2, 1: 1}
    assert sum(class_quotas({0: 1000, 1: 331}, 0.25).values()) == math.ceil(0.25 * 1331)


def test_split_exact_and_stable(spark):
    rng = random.Random(7)
    members = [(f"{i:010d}", int(rng.random() < 0.25)) for i in range(2000)]
    df = spark.createDataFrame(members, "member_id string, churned long")
    config = ChurnConfig(seed=42, rank_buckets=256)
    got = {r.member_id: r.holdout for r in stratified_split(df, config).collect()}
    again = {r.member_id: r.holdout for r in stratified_split(df.repartition(13), config).collect()}
    assert got == again
    counts = {c: sum(1 for _, y in members if y == c) for c in (0, 1)}
    quotas = class_quotas(counts, 0.25)
    for c in (0, 1):
        ranked = sorted((hashlib.md5(f"42:{m}".encode()).hexdigest(), m) for m, y in members if y == c)
        chosen = {m for _, m in ranked[: quotas[c]]}
        assert {m for m, y in members if y == c and got[m]} == chosen


def test_many_rankings_in_one_job_match_single_ones(spark, monkeypatch):
    rows = [(d, (i * 7 % 23) / 23, int(i * (d + 3) % 5 == 0)) for d in range(4) for i in range(10 + 30 * d)]
    scored = spark.createDataFrame(rows, "day int, score double, churned int")
    for per_bucket in (ranking.SCORES_PER_BUCKET, 3):
        monkeypatch.setattr(ranking, "SCORES_PER_BUCKET", per_bucket)
        for r in ranking.metrics_by(scored, 0.2, "day").collect():
            own = sorted((s, c) for d, s, c in rows if d == r.day)
            cut = sorted((s for s, _ in own), reverse=True)[max(int(len(own) * 0.2), 1) - 1]
            flagged, positives = [c for s, c in own if s >= cut], sum(c for _, c in own)
            steps = {s: [c for t, c in own if t >= s] for s, _ in own}
            precision = sum(c * sum(steps[s]) / len(steps[s]) for s, c in own) / positives
            assert (r.rows, r.positives) == (len(own), positives)
            assert r.average_precision == pytest.approx(precision)
            assert (r.precision_at_top_share, r.recall_at_top_share) == (sum(flagged) / len(flagged), sum(flagged) / positives)
