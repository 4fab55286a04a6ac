"""The estimation behind the quality rules, against plain Python and against known labels."""

from __future__ import annotations

import math
import random

import pytest

from tradelens.llm.quality_rules import BAD_DOCUMENT, GOOD_DOCUMENT, document_quality, fit_vote_model
from tradelens.plans.tables import read_table


def _fitted(rows, rounds, smoothing=0.01):
    """The same estimation, row by row."""
    rules = range(len(rows[0]))
    good, bad, share = [list(GOOD_DOCUMENT) for _ in rules], [list(BAD_DOCUMENT) for _ in rules], 0.5
    for _ in range(rounds):
        weights = []
        for row in rows:
            g = share * math.prod(good[i][1 - v] for i, v in enumerate(row))
            b = (1 - share) * math.prod(bad[i][1 - v] for i, v in enumerate(row))
            weights.append(g / (g + b))
        extra = smoothing * len(rows)
        share = (sum(weights) + extra / 2) / (len(rows) + extra)
        total = sum(weights)
        good = [
            [(sum(w for w, r in zip(weights, rows) if r[i] == v) + p * extra) / (total + extra) for v, p in zip((1, 0, -1), GOOD_DOCUMENT)]
            for i in rules
        ]
        bad = [
            [(sum(1 - w for w, r in zip(weights, rows) if r[i] == v) + p * extra) / (len(rows) - total + extra) for v, p in zip((1, 0, -1), BAD_DOCUMENT)]
            for i in rules
        ]
    return share, good, bad


def test_estimation_equals_plain_python(spark):
    rng = random.Random(2)
    rows = [[rng.choices((1, 0, -1), (8, 2, 1) if i % 5 else (2, 2, 6))[0] for _ in range(4)] for i in range(400)]
    model = fit_vote_model(spark.createDataFrame([(r,) for r in rows], "votes array<int>"), 4, max_rounds=6, tolerance=0)
    share, good, bad = _fitted(rows, 6)
    assert model.share == pytest.approx(share)
    assert sum(model.good + model.bad, []) == pytest.approx(sum(good + bad, []))


def test_verdicts_agree_with_the_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    verdicts = document_quality(spark, folder).where("NOT base_failed")
    labels = read_table(spark, folder, "labels").where("quality IS NOT NULL")
    counts = {(r.quality, r.kept): r["count"] for r in verdicts.join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    agreed = counts.get((1, True), 0) + counts.get((0, False), 0)
    assert agreed >= 0.98 * sum(counts.values()) and counts.get((0, False), 0) > 0
    # One bad vote, here for repeated lines, doesn't reject a document that is good otherwise.
    lines = read_table(spark, folder, "documents").selectExpr("doc_id", "size(split(text, '\\n')) AS n_lines")
    assert verdicts.join(lines, "doc_id").where("kept AND n_dup_lines > 0.3 * n_lines").count() > 0
