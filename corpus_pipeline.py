"""From raw documents to token ids: the stages of a training corpus, one after another.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. ``run`` writes the result of
each as a Parquet table and reads it again for the next, so a stage that has finished is never
computed again. All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.bpe import encode_texts
from tradelens.llm.mixing import WEIGHTS, document_levels, mix_sources
from tradelens.llm.near_dedup import keep_one_per_class
from tradelens.llm.quality_rules import filter_by_quality
from tradelens.llm.suffix_dedup import remove_repeated_text
from tradelens.plans.tables import read_table
from tradelens.sinks.files import scratch_folder


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return filter_by_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return keep_one_per_class(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the runs of 200 bytes that occur elsewhere; documents left empty go."""
    others = [c for c in docs.columns if c != "text"]
    cut = remove_repeated_text(docs.select("text", F.struct(*others).alias("others")), whole_characters=True)
    return cut.select(F.col("kept").cast("string").alias("text"), "others.*").where("trim(text) != ''").select(*docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents mixed to the target weights; one that several epochs take comes several times."""
    return mix_sources(docs, document_levels(), WEIGHTS).select("doc.*")


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as token ids."""
    return encode_texts(docs).drop("text")


STAGES = (
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("source mix", source_mix),
    ("token ids", token_ids),
)


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the stored token ids of what they keep."""
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = scratch_folder(spark, f"corpus-stage-{number}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
