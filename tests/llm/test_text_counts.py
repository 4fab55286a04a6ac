"""Quality rules and the license scan against plain loops over the same words."""

from __future__ import annotations

import random
import re
from collections import Counter

from corpus_rows import documents, prose
from tradelens.llm.license_scan import Template, scan_licenses
from tradelens.llm.quality_rules import RULES, Verdict, filter_by_quality, score_quality

SHOUTED = " ".join(["BUY NOW!! CHEAP!!"] * 60)
SYMBOLS = " ".join(w + "***" for w in prose(3).split())
TEXTS = [
    None, "", " \n\t ", "one", prose(1), prose(2), SHOUTED, SYMBOLS, "a b c a b c\na b\n\na b\r\nx\x0by", "é é é b",
    *(prose(i) for i in range(10, 30)), *(" ".join(w + "#" for w in prose(i).split()) for i in range(30, 34)),
    prose(1), *("\n".join([prose(i, 12)] * 9) for i in range(40, 44)),
]


def _expected_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_counts_and_verdicts(spark):
    scored = score_quality(documents(spark, TEXTS), ["doc_id", "quality"]).collect()
    assert len(scored) == len(TEXTS)
    for row in scored:
        text, q = TEXTS[row.doc_id], row.quality
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == _expected_counts(text)
        assert q.base_failed == (q.n_words < 50 or q.n_repeat_words > 0.5 * q.n_words)
        assert q.kept == (text is not None and text.isascii() is False and "*" not in text and "#" not in text and "\n" not in text and len(text) > 20)


def test_filter_keeps_rows_as_they_are(spark):
    docs = documents(spark, TEXTS)
    kept = filter_by_quality(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(t for t in TEXTS if t in {prose(i) for i in (1, 2, *range(10, 30))})
    assert filter_by_quality(docs.where("false")).count() == 0


def test_vocabulary_does_not_depend_on_length(spark):
    rng = random.Random(4)
    rich, poor = (" ".join(rng.choices(prose(50, n).split(), k=60_000)) for n in (8000, 100))
    docs = documents(spark, [*(prose(i) for i in range(10, 20)), rich, poor, poor + " end"])
    scored = score_quality(docs, ["doc_id"], verdict=Verdict([r for r in RULES if r.name == "vocabulary"]))
    assert sorted(r.doc_id for r in scored.where("quality.kept").collect()) == list(range(11))


def test_license_phrases_and_notices(spark):
    templates = (
        Template("mit", "under the mit license", exact=True),
        Template("nc", "cc by nc", exact=True),
        Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    )
    texts = [
        None, "", "cc by", "CC-BY-NC cc, by; nc", "under the MİT license", "Released UNDER the (MIT) license under the mit license",
        "x y redistribution and use in source and in binary forms, with or without modification, are permitted z",
        "redistribution of source and use of forms", prose(5, 3000) + " cc by nc",
    ]
    docs = documents(spark, texts + texts[3:4])
    found = {i: [] for i in range(len(texts) + 1)}
    for row in scan_licenses(docs, ["doc_id", "n_words"], templates=templates).collect():
        found[row.doc_id] = [(f.label, f.first_word, f.last_word) for f in row.found]
    assert found[3] == found[9] == [("nc", 0, 2), ("nc", 3, 5)]
    assert found[5] == [("mit", 1, 4), ("mit", 5, 8)]
    assert found[6] == [("bsd", 2, 16)]
    assert found[8] == [("nc", 3000, 3002)]
    assert [found[i] for i in (0, 1, 2, 4, 7)] == [[]] * 5
