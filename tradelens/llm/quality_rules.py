"""Keep or reject documents by weak supervision over simple quality rules.

Each rule looks at a few counts of the whole text and votes good, votes bad or
abstains. No rule is trusted by itself. Expectation-maximisation over the votes of all
documents estimates how often good and bad documents get each vote of each rule, and a document is kept
when its posterior probability of being good reaches a threshold. So one bad vote that good
documents get as often is outweighed, while votes that come together on the same documents count.

The votes of the corpus are first counted per combination (at most three to the power of
the number of rules, whatever the corpus size), so the iterations never touch the texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.expressions import free_names, let, white_space_words, whole_text
from tradelens.plans.tables import read_table
from tradelens.sinks.files import checkpointed

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_block_distinct_words",
    "n_capitals",
    "n_exclamations",
)
# Most words of a block in which the vocabulary is measured.
BLOCK_WORDS = 1000


@dataclass(frozen=True)
class Rule:
    """A labelling rule: SQL conditions over :data:`COUNTS`; neither true means it abstains."""

    name: str
    bad: str = "false"
    good: str = "false"


# Limits of bad votes are those in common use for web text: a tenth of symbols per word, three tenths of
# repeated lines or phrases, a mean word length of 3 to 10. Clean text keeps far from them, which earns the good
# votes. Rules overlap, as the estimation learns a rule's worth from how it agrees with others.
RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.01 * n_words"),
    Rule("symbol_density", bad="n_symbols > 0.05 * word_chars", good="n_symbols <= 0.002 * word_chars"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words", good="n_repeat_words <= 0.05 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines", good="n_dup_lines = 0"),
    Rule("capitals", bad="n_capitals > 0.3 * word_chars", good="n_capitals <= 0.1 * word_chars"),
    Rule("exclamations", bad="n_exclamations > 0.1 * n_words", good="n_exclamations <= 0.01 * n_words"),
    Rule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 10 * n_words",
        good="word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
    Rule("vocabulary", bad="n_block_distinct_words < 0.2 * n_words", good="n_block_distinct_words >= 0.4 * n_words"),
)
VOTES = (1, 0, -1)
# Chances of a good vote, no vote and a bad vote before any document is seen.
GOOD_DOCUMENT, BAD_DOCUMENT = (0.7, 0.25, 0.05), (0.3, 0.3, 0.4)


@dataclass(frozen=True)
class VoteModel:
    """The share of good documents, and per rule the chances of each of :data:`VOTES` for good and for bad ones."""

    share: float
    good: list[list[float]]
    bad: list[list[float]]


def posterior_good(votes: Column, model: VoteModel) -> Column:
    """Probability that a row is good, from its array of votes."""
    weights = [math.log(g / b) for good, bad in zip(model.good, model.bad) for g, b in zip(good, bad)]
    # The weights are one array value, so every round runs the same compiled code.
    by_rule = F.transform(votes, lambda v, i: F.get(F.lit(weights), i * len(VOTES) + 1 - v))
    prior = F.lit(math.log(model.share / (1 - model.share)))
    return 1 / (1 + F.exp(-F.aggregate(by_rule, prior, lambda total, x: total + x)))


def _words_in_repeated_windows(words: Column) -> Column:
    """Words covered by three-word windows that occur twice or more among ``words``."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            by_hash,
            lambda s: F.size(
                F.array_distinct(
                    F.flatten(
                        F.transform(
                            F.filter(
                                s,
                                lambda e, j: (e["h"] == F.get(s, j - 1)["h"]) | (e["h"] == F.get(s, j + 1)["h"]),
                            ),
                            lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2),
                        )
                    )
                )
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    counted = let(
        windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h))
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(counted)


def _distinct_words_in_blocks(words: Column) -> Column:
    """Distinct words of each block of ``words``, summed over blocks of equal size that cover them all.

    The share of distinct words in a whole text falls with its length, however good the text is.
    """
    blocks = F.greatest(F.ceil(F.size(words) / BLOCK_WORDS), F.lit(1))

    def begin(i: Column) -> Column:
        return F.floor(i * F.size(words) / blocks).cast("int")

    distinct = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda i: F.size(F.array_distinct(F.slice(words, begin(i) + 1, begin(i + 1) - begin(i)))).cast("long"),
    )
    return F.aggregate(distinct, F.lit(0).cast("long"), lambda total, n: total + n)


def text_counts(text: Column) -> Column:
    """A struct of :data:`COUNTS` for one whole text."""
    words = let(
        white_space_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _words_in_repeated_windows(w).cast("long").alias("n_repeat_words"),
            _distinct_words_in_blocks(w).alias("n_block_distinct_words"),
        ),
    )
    lines = let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return let(
        F.struct(words.alias("w"), lines.alias("l")),
        lambda s: F.struct(
            s["w"]["n_words"].alias("n_words"),
            s["w"]["word_chars"].alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            s["l"]["n_lines"].alias("n_lines"),
            s["l"]["n_dup_lines"].alias("n_dup_lines"),
            s["w"]["n_repeat_words"].alias("n_repeat_words"),
            s["w"]["n_block_distinct_words"].alias("n_block_distinct_words"),
            F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            (F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
        ),
    )


def fit_vote_model(
    votes: DataFrame, n_rules: int, smoothing: float = 0.01, max_rounds: int = 50, tolerance: float = 1e-3
) -> VoteModel:
    """What votes good and bad documents get, from the column ``votes`` of all rows.

    Expectation-maximisation: the model gives every combination of votes a posterior, and the posteriors give a
    new model. It begins with even shares, :data:`GOOD_DOCUMENT` and :data:`BAD_DOCUMENT`, which also count as
    the outcome of ``smoothing`` times as many extra rows of either kind as there are rows. Without rows it
    stays as it begins.
    """
    patterns = votes.groupBy("votes").agg(F.count(F.lit(1)).alias("n")).coalesce(1).transform(checkpointed)
    given = [F.get("votes", F.lit(i)) == v for i in range(n_rules) for v in VOTES]
    model = VoteModel(0.5, [list(GOOD_DOCUMENT)] * n_rules, [list(BAD_DOCUMENT)] * n_rules)
    for _ in range(max_rounds):
        good = F.col("n") * posterior_good(F.col("votes"), model)
        sums = patterns.agg(
            F.sum("n").alias("n"),
            F.sum(good).alias("good"),
            F.array(*(F.sum(F.when(x, F.col("n")).otherwise(0)) for x in given)).alias("votes"),
            F.array(*(F.sum(F.when(x, good).otherwise(0.0)) for x in given)).alias("votes_of_good"),
        ).first()
        if not sums["n"]:
            break
        of_good = np.reshape(sums["votes_of_good"], (n_rules, len(VOTES)))
        of_bad = np.reshape(sums["votes"], (n_rules, len(VOTES))) - of_good
        extra, before = smoothing * sums["n"], model
        model = VoteModel(
            (sums["good"] + extra / 2) / (sums["n"] + extra),
            *(
                ((counts + np.multiply(start, extra)) / (counts.sum(axis=1, keepdims=True) + extra)).tolist()
                for counts, start in ((of_good, GOOD_DOCUMENT), (of_bad, BAD_DOCUMENT))
            ),
        )
        if np.abs(np.subtract([model.good, model.bad], [before.good, before.bad])).max() < tolerance:
            break
    return model


@dataclass(frozen=True)
class Verdict:
    """When a document is kept: it has ``min_words`` words, of which no more than ``max_repeat_share`` are in
    repeated three-word windows, and the votes of ``rules`` make it good with ``min_posterior``."""

    rules: Sequence[Rule] = RULES
    min_words: int = 50
    max_repeat_share: float = 0.5
    min_posterior: float = 0.5

    def votes(self, counts: str) -> Column:
        """The rules' votes on the struct column ``counts`` of :data:`COUNTS`."""

        def true(condition: str) -> Column:
            return F.expr(re.sub(r"\b(" + "|".join(COUNTS) + r")\b", rf"`{counts}`.\1", condition))

        return F.array(*(F.when(true(r.bad), -1).when(true(r.good), 1).otherwise(0) for r in self.rules))

    def base_failed(self, counts: str) -> Column:
        n = F.col(counts)["n_words"]
        return (n < self.min_words) | (F.col(counts)["n_repeat_words"] > self.max_repeat_share * n)

    def fit(self, counted: DataFrame, counts: str) -> VoteModel:
        # The rules judge what the base rules leave; short texts would pass for a kind of their own.
        left = counted.where(~self.base_failed(counts))
        return fit_vote_model(left.select(self.votes(counts).alias("votes")), len(self.rules))


def _with_counts(docs: DataFrame, text_col: str, counts: str) -> DataFrame:
    # Behind an explode, the counts are computed once per row however many conditions read them.
    return docs.withColumn(counts, F.explode(F.array(text_counts(whole_text(text_col)))))


def score_quality(docs: DataFrame, keep: Sequence[str], text_col: str = "text", verdict: Verdict = Verdict()) -> DataFrame:
    """One row per row of ``docs``: the columns ``keep``, then one struct column ``quality``.

    ``quality`` holds :data:`COUNTS`, ``base_failed``, ``posterior`` and ``kept`` (see :class:`Verdict`). A NULL text
    counts as empty, and an empty text fails. Repeated rows each get their own row. The
    column ``quality`` replaces one of that name in ``keep``.
    """
    kept_columns = [F.col(f"`{c}`") for c in keep if c != "quality"]
    counted = _with_counts(docs, text_col, "quality").select(*kept_columns, "quality").transform(checkpointed)
    posterior = posterior_good(verdict.votes("quality"), verdict.fit(counted, "quality"))
    base_failed = verdict.base_failed("quality")
    return counted.withColumn(
        "quality",
        F.col("quality")
        .withField("base_failed", base_failed)
        .withField("posterior", posterior)
        .withField("kept", ~base_failed & (posterior >= verdict.min_posterior)),
    )


def filter_by_quality(docs: DataFrame, text_col: str = "text", verdict: Verdict = Verdict()) -> DataFrame:
    """The rows of ``docs`` that :func:`score_quality` keeps, with their columns unchanged.

    The texts are counted twice, once for the model and once for the verdicts, so none is ever stored or shuffled.
    """
    (counts,) = free_names(docs, "counts")
    counted = _with_counts(docs, text_col, counts)
    posterior = posterior_good(verdict.votes(counts), verdict.fit(counted, counts))
    return counted.where(~verdict.base_failed(counts) & (posterior >= verdict.min_posterior)).drop(counts)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base rules and the verdict for every row of ``documents``."""
    scored = score_quality(read_table(spark, data_dir, "documents"), ["doc_id"])
    return scored.select(
        "doc_id",
        *(F.col(f"quality.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        F.col("quality.base_failed"),
        F.col("quality.kept"),
        F.col("quality.posterior"),
    )
