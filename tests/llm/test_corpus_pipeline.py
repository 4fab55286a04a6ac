"""The stages of the corpus pipeline, one after another over made-up documents."""

from __future__ import annotations

import corpus_pipeline
from corpus_rows import prose


def test_pipeline_takes_out_what_its_stages_are_for(spark, tmp_path):
    shared = prose(900, 60)
    good = [prose(i, 150) for i in range(30)]
    texts = [*good, good[0], good[1] + " one more word", " ".join(w + "***" for w in prose(50, 150).split()), "short", None]
    texts += [f"{prose(70 + i, 90)} {shared} {prose(80 + i, 90)}" for i in range(3)]
    rows = [(i, t, "en", f"src{i % 3}", len(t or ""), 7, 8, "x") for i, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long, n_bytes int, kept int, node string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))

    left = []
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        assert {(r.n_bytes, r.kept, r.node) for r in docs.collect()} == {(7, 8, "x")}
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert set(left[0]) == {*range(32), 35, 36, 37}  # without symbols, too short and missing texts
    assert set(left[1]) == {*range(30), 35, 36, 37}  # without the exact and the near copy
    assert all(left[2][i] == good[i] for i in range(30))
    assert all(prose(70 + i, 90)[:400] in left[2][35 + i] and shared[10:-10] not in left[2][35 + i] for i in range(3))

    ids = corpus_pipeline.run(spark, str(tmp_path))
    assert "text" not in ids.columns and {r.doc_id for r in ids.select("doc_id").collect()} <= set(left[2])
