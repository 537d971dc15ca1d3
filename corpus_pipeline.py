"""From raw documents to token ids, one stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscope.llm import language_id, mixing, ngram_join, pieces, substring_dedup
from subscope.llm.tables import materialise


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit no language better
    than the others; ``lang`` becomes the language found."""
    found = language_id.identify(docs, language_id.fit_dictionaries(docs), margin=0.002)
    return found.where("NOT rejected").select(F.col("doc").withField("lang", F.col("lang_pred")).alias("doc")).select("doc.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents linked by 80 % common five-word sequences, keep the one with
    the smallest id, and of those that share it the one with the smallest hash of
    its text; rows without an id come last.  Rows equal in both count once."""
    place = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.coalesce(F.sha2(F.col("text").cast("binary"), 256), F.lit("")).alias("digest"),
    ).cast("struct<unnamed: boolean, id: bigint, digest: string>")
    placed = docs.withColumn("_place", place)
    groups = ngram_join.join_similar(placed, n=5, percent=80, key="_place")
    first = groups.where("_place = component_id").select("_place").distinct()
    return placed.join(first, "_place", "left_semi").dropDuplicates(["_place"]).select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that also stand earlier, so one of each
    stays in the corpus; documents of which nothing is left go."""
    found = substring_dedup.remove_repeats(docs, length=35, keep_first=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("doc.text"))
    doc = F.col("doc").withField("text", text).withField("n_chars", F.length(text).cast("long"))
    return found.where("n_removed < n_words").select(doc.alias("doc")).select("doc.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources, weighed 3, 1, 2 in
    turn, make up one and a half times the corpus."""
    return mixing.repeat_taken(mixing.mix_sources(docs, weights=[3, 1, 2], share=1.5, most=2.0))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix, by the model in the folder that
    TOKENIZER_DIR names."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs.select("doc_id", "text"), model).select("doc.doc_id", "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram join", keep_one_of_near_copies),
    ("substring dedup", drop_repeated_passages),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
