"""Near-duplicates and repeated text against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from corpus_rows import documents, prose
from tradelens.llm.components import connected_components
from tradelens.llm.near_dedup import class_members, dart_signatures, keep_one_per_class
from tradelens.llm.suffix_dedup import remove_repeated_text


def _edited(text: str, every: int) -> str:
    return " ".join("edit" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_near_duplicates_share_a_class_and_others_do_not(spark):
    base = prose(1, 300)
    texts = [
        base, base, *(" ".join(["new", *base.split()[i:]]) for i in range(1, 12)), _edited(base, 4), prose(2, 300),
        None, "", " ", "two words", "two words", "two  words", "other words", *(prose(i, 60) for i in range(5, 15)),
    ]
    docs = documents(spark, texts)
    classes: dict[int, set[int]] = {}
    for row in class_members(docs).collect():
        classes.setdefault(row["class"], set()).add(row.id)
    groups = sorted(map(sorted, classes.values()))
    assert [g for g in groups if len(g) > 1] == [list(range(13)), [15, 16], [18, 19, 20]]
    kept = keep_one_per_class(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [g[0] for g in groups]
    assert keep_one_per_class(docs.where("false")).count() == 0


def test_copies_that_only_resemble_their_original_join_it(spark):
    texts = []
    for group in range(2):
        original = prose(100 + group, 300).split()
        texts.append(" ".join(original))
        for copy in range(300):
            # Six changed words in places of their own: 0.8 or more to the original, less to most copies.
            places = random.Random(f"{group} {copy}").sample(range(5, 295, 5), 6)
            texts.append(" ".join(f"new{copy}" if i in places else w for i, w in enumerate(original)))
    sizes = class_members(documents(spark, texts)).groupBy("class").count().collect()
    assert [r["count"] for r in sizes] == [301] * 2


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 300).astype(np.uint64)
    a, b = rng.random(200) * 3 + 0.01, rng.random(200) * 3 + 0.01
    signature = dart_signatures(
        np.r_[elements[:200], elements[100:]], np.r_[a, b], np.repeat([0, 1], 200), owners=2, size=4000
    )
    common = np.minimum(a[100:], b[:100]).sum()
    assert abs((signature[0] == signature[1]).mean() - common / (a.sum() + b.sum() - common)) < 0.04


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert dict(map(tuple, found)) == expected and len(found) == len(expected)


def _without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        out = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                out[i : i + length] = b"\1" * length
        runs = sum(map(bool, bytes(out).split(b"\0")))
        yield len(d), sum(out), runs, bytes(x for x, gone in zip(d, out) if not gone)


def test_repeated_text_is_removed_exactly(spark):
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ß", k=rng.randint(10, 60))) for _ in range(12)]
    texts = [None, "", "x" * 100]
    for _ in range(120):
        own = ("".join(rng.choices("abcdé ß", k=rng.randint(1, 40))) for _ in range(9))
        texts.append("".join(rng.choice(passages) if rng.random() < 0.3 else x for x in own))
    texts += texts[5:8]
    docs = documents(spark, texts).repartition(4)
    rows = sorted(remove_repeated_text(docs, 20).collect(), key=lambda r: r.doc_id)
    assert [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows] == list(_without_repeats(texts, 20))
    whole = remove_repeated_text(docs, 20, whole_characters=True).collect()
    assert all(set(bytes(r.kept).decode()) <= set(texts[r.doc_id] or "") for r in whole)
