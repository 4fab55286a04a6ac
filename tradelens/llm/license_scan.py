"""Find license notices in documents by diagonal voting.

Every run of ``GRAM_WORDS`` words of a text is hashed and joined with the runs of the
license templates. A match votes for the diagonal ``position in text - position in
template``: a notice that stands word for word puts all its votes on one diagonal, which is
then its first word; inserted or missing words move the rest of the notice to a neighbouring
diagonal. Neighbouring diagonals are merged, and a merged span counts when it covers enough
of the template and is not much longer than it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tradelens.llm.expressions import let, whole_text
from tradelens.plans.tables import read_table

GRAM_WORDS = 3


@dataclass(frozen=True)
class Template:
    """Words to look for and the label they give; ``exact`` accepts no other or missing word."""

    label: str
    text: str
    exact: bool = False


# Short phrases that name a license, which must stand word for word.
PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# The customary notices of common licenses, matched even where words differ.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
             "and associated documentation files the software to deal in the software without restriction"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file "
             "except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the "
             "gnu general public license as published by the free software foundation"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international "
             "license"),
    Template("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 "
             "international license"),
)


def license_words(text: Column) -> Column:
    """Words of ASCII digits, letters (A-Z in lower case) and all characters above U+007F."""
    # The Kelvin sign is the one other character that would become an ASCII letter.
    lowered = F.lower(F.replace(text, F.lit("K"), F.lit("Ω")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _word_grams(words: Column) -> Column:
    """Hash of each run of ``GRAM_WORDS`` words, by position; none for fewer words."""
    grams = F.transform(
        F.sequence(F.lit(0), F.size(words) - GRAM_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(GRAM_WORDS))),
    )
    return F.when(F.size(words) >= GRAM_WORDS, grams)


def _template_grams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per template position; as small as the templates given."""
    rows = F.array(
        *(
            F.struct(
                F.lit(i).alias("template"),
                F.lit(t.label).alias("label"),
                F.lit(t.exact).alias("exact"),
                license_words(F.lit(t.text)).alias("words"),
            )
            for i, t in enumerate(templates)
        )
    )
    return (
        spark.range(1)
        .select(F.inline(rows))
        .select(
            "template",
            "label",
            "exact",
            (F.size("words") - GRAM_WORDS + 1).alias("n_grams"),
            F.posexplode(_word_grams(F.col("words"))).alias("template_at", "gram"),
        )
    )


def scan_licenses(
    docs: DataFrame,
    keep: Sequence[str],
    text_col: str = "text",
    templates: Sequence[Template] = PHRASES + NOTICES,
    max_shift: int = 4,
    min_share: float = 0.7,
) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, ``n_words`` and ``found``.

    ``found`` is an array of (label, exact, first_word, last_word, share), one entry per
    place where a template was found, words counted from 0; ``share`` is the part of the
    template's word runs that match. Exact templates need all of them in a row; for the others
    diagonals at most ``max_shift`` apart are merged, and the span must match ``min_share`` of
    the template and be at most half as long again. Templates have at least three words. A
    NULL text counts as empty and has nothing; repeated rows each get their own row. Columns
    ``n_words`` and ``found`` replace those of the same name in ``keep``.
    """
    grams = F.broadcast(_template_grams(docs.sparkSession, templates))
    in_text = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*(docs[f"`{c}`"] for c in keep if c not in ("n_words", "found"))).alias("kept"),
        let(
            license_words(whole_text(text_col)),
            lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _word_grams(w).alias("grams")),
        ).alias("text"),
    ).select("row", "kept", "text.n_words", F.posexplode_outer("text.grams").alias("at", "gram"))
    # What belongs to a row or a template is part of the keys, so that only numbers are aggregated.
    of_row, of_template = ["row", "kept", "n_words"], ["template", "label", "exact", "n_grams"]
    # Rows without any match keep one group of their own, so the texts are read once.
    diagonals = (
        in_text.join(grams, "gram", "left")
        .groupBy(*of_row, *of_template, (F.col("at") - F.col("template_at")).alias("diagonal"))
        .agg(
            F.count("template").alias("votes"),
            F.min("at").alias("start"),
            F.max("at").alias("end"),
        )
    )
    by_diagonal = W.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(by_diagonal)
    spans = (
        diagonals.withColumn("new", F.when(F.col("exact") | (apart > max_shift) | apart.isNull(), 1).otherwise(0))
        .withColumn("span", F.sum("new").over(by_diagonal))
        .groupBy(*of_row, *of_template, "span")
        .agg(
            F.least(F.lit(1.0), F.sum("votes") / F.col("n_grams")).alias("share"),
            F.min("start").alias("start"),
            (F.max("end") + GRAM_WORDS - 1).alias("end"),
        )
    )
    length = F.col("end") - F.col("start") + 1
    template_length = F.col("n_grams") + GRAM_WORDS - 1
    verified = F.when(F.col("exact"), F.col("share") == 1.0).otherwise(
        (F.col("share") >= min_share) & (length <= 1.5 * template_length)
    )
    place = F.struct(
        "label", "exact", F.col("start").cast("long").alias("first_word"), F.col("end").cast("long").alias("last_word"),
        "share",
    )
    return (
        spans.groupBy(*of_row)
        .agg(F.sort_array(F.collect_list(F.when(verified, place))).alias("found"))
        .select("kept.*", "n_words", "found")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every row of ``documents``, summed up per document."""

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    found = scan_licenses(read_table(spark, data_dir, "documents"), ["doc_id"])
    phrases = F.filter("found", lambda p: p["exact"])
    starts = F.transform(phrases, lambda p: p["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda p: p["share"])), F.lit(0.0)).alias("score"),
    )
