"""Exact duplicates and the audit of filters against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from corpus_rows import documents, prose
from tradelens.llm import exact_dedup
from tradelens.llm.exact_dedup import bucket_directory, build_index, cell_of_key, document_copies, exact_groups
from tradelens.llm.filter_audit import audit_filters, document_filter_audit
from tradelens.plans.tables import read_table
from tradelens.sinks.files import scratch_folder


def _groups(rows):
    """What to expect for rows (id, text): a NULL text is empty, and the largest id of each text stays."""
    texts = Counter(t or "" for _, t in rows)
    last = {}
    for i, text in sorted(rows):
        last[text or ""] = i
    return sorted(
        (i, last[t or ""], texts[t or ""], last[t or ""] == i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows
    )


def test_equal_texts_form_a_group(spark):
    texts = [None, "", " ", "same", "same ", "Same", *["hot copy"] * 700, *(prose(i % 90, 20) for i in range(200)), "é" * 70_000, "é" * 70_000]
    docs = documents(spark, texts).repartition(7)
    found = sorted(map(tuple, exact_groups(docs).collect()))
    assert found == _groups(list(enumerate(texts)))
    assert exact_groups(docs.where("false")).count() == 0


def test_copies_in_the_tables(spark, odd_dir):
    rows = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect()]
    copies = document_copies(spark, odd_dir)
    assert copies.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted(map(tuple, copies.collect())) == _groups(rows)


def test_texts_whose_hashes_collide_stay_apart(monkeypatch, spark):
    # Every text gets the same hash, so all of them share one chain.
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    texts = ["a", "b", "a", None, "c", "b", "a"]
    assert sorted(map(tuple, exact_groups(documents(spark, texts)).collect())) == _groups(list(enumerate(texts)))


def test_overfull_buckets_are_split(spark):
    keys = spark.range(40_000).select(F.xxhash64("id").alias("key"))
    near = spark.range(3000).select((F.col("id") + 5).alias("key"))  # all begin with the same bits
    directory, bits = bucket_directory(keys.union(keys).union(near), bucket_texts=1000)
    sizes = keys.union(near).withColumn("cell", cell_of_key(bits)).join(directory, "cell").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 43_000
    small = sorted(r["count"] for r in sizes)
    # Only the keys that the directory can't tell apart stay together.
    assert small[-1] >= 3000 and small[-2] <= 1000 and len(small) < 200
    _, bits = bucket_directory(keys, bucket_texts=1000)
    assert 6 <= bits <= 8


def test_an_index_file_holds_whole_buckets_in_order(monkeypatch, spark):
    monkeypatch.setattr(exact_dedup, "HELD_BYTES", 500)
    path = scratch_folder(spark, "index")
    build_index(documents(spark, [f"text {i % 400}" for i in range(900)]).repartition(5), path)
    index = spark.read.parquet(path).withColumn("file", F.input_file_name())
    assert index.count() == 400 and index.agg(F.sum("copies")).first()[0] == 900
    assert index.groupBy("bucket").agg(F.countDistinct("file").alias("n")).where("n > 1").count() == 0


def _audit(docs, labels):
    """The audit by running every order of the filters over all rows (id, text, part)."""
    fails, first = {}, {}
    for i, text, _ in sorted(docs):
        first.setdefault(text or "", i)
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] != i,
        }
    rows, shapley = {}, Counter()
    for part in {p or "" for _, _, p in docs}:
        here = [i for i, _, p in docs if (p or "") == part]
        for order in permutations("ABCDE"):
            left = here
            for step, name in enumerate(order, 1):
                out = [i for i in left if fails[i][name]]
                gone = set(here) - set(left)
                left = [i for i in left if not fails[i][name]]
                good, toxic = (sum(labels.get(i, (None, None))[k] == 1 for i in out) for k in range(2))
                alone = sum(f == {**dict.fromkeys("ABCDE", False), name: True} for f in map(fails.get, here))
                rows[part, "".join(order), step] = [len(left), len(out), sum(fails[i][name] for i in gone), alone, good, toxic]
                shapley[part, name] += len(out)
    return sorted((*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in rows.items())


def test_audit_equals_running_every_order(spark):
    long, caps = prose(1, 150), prose(2, 150).upper()
    texts = [long, long, "short", "short", None, "", caps, "$ " + prose(3, 120), prose(4, 30) * 6, caps + "#", *(prose(i, 110) for i in range(5, 12)), long]
    docs = documents(spark, texts).repartition(3)
    known = {0: (1, 0), 1: (1, 1), 2: (0, 1), 6: (None, 1), 7: (1, None), 99: (1, 1)}
    labels = spark.createDataFrame([(i, *v) for i, v in known.items()], "doc_id long, quality int, toxic int")
    rows = [(r.doc_id, r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, audit_filters(docs, labels.union(labels)).collect())) == _audit(rows, known)
    assert audit_filters(docs.where("false"), labels).count() == 0


def test_audit_of_the_tables(spark, odd_dir):
    docs = [tuple(r) for r in read_table(spark, odd_dir, "documents").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, odd_dir, "labels").collect()}
    assert sorted(map(tuple, document_filter_audit(spark, odd_dir).collect())) == _audit(docs, labels)
