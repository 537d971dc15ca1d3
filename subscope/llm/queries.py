"""The corpus jobs with their production parameters, each taking
``(spark, data_dir)`` and reading ``<data_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscope.llm import ann, clustering, code_search, language_id, line_dedup, mixing, ngram_join, page_text, pieces, substring_dedup, suffix_tree, warc
from subscope.llm.tables import materialise
from subscope.session import work_dir


def _table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns)


def held_out(key: str, folds: int) -> Column:
    """Whether a document belongs to the fold kept from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 35 words or more that also stand
    elsewhere in the corpus, with a digest of what is kept."""
    found = substring_dedup.remove_repeats(_table(spark, data_dir, "documents", "doc_id", "text"), length=35)
    return found.select("doc.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out of training."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "lang")
    dictionaries = language_id.fit_dictionaries(docs.where(~held_out("doc_id", 5)))
    found = language_id.identify(docs.select("doc_id", "text"), dictionaries, margin=0.002)
    return found.select("doc.doc_id", held_out("doc.doc_id", 5).alias("held_out"), "lang_pred", "score", "rejected")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of all sources, weighed 3, 1, 2 in turn, of one and a half times
    the corpus."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text", "source")
    mix = mixing.mix_sources(docs, weights=[3, 1, 2], share=1.5, most=2.0)
    return mix.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives and read the archives back: what each
    record holds, and which record a repeated payload refers to."""
    path = work_dir(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages", "page_id", "url", "html"), path)
    records = warc.read_archives(spark, path).where("problem IS NULL")
    number = lambda c: F.nullif(F.regexp_extract(c, r"<urn:record:(-?\d+)>", 1), F.lit("")).cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without menus, notices, adverts and comments."""
    found = page_text.extract_text(_table(spark, data_dir, "pages", "page_id", "url", "html"))
    return found.select("doc.page_id", "doc.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest 64-bit sign codes, exactly, of every fiftieth embedding."""
    codes = _table(spark, data_dir, "embeddings", "vec_id", "embedding").select(F.col("vec_id").alias("id"), code_search.sign_code(F.col("embedding")).alias("code"))
    return code_search.nearest_codes(codes, codes.where("id % 50 = 0"), k=10)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return ann.search(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a suffix tree, beside that of
    plain word frequencies; a tenth is held out of training."""
    docs = _table(spark, data_dir, "documents", "doc_id", "text")
    tree = suffix_tree.fit_tree(docs.where(~held_out("doc_id", 10)))
    scored = suffix_tree.unigram_scores(docs, ~held_out("doc_id", 10), tree=tree)
    return scored.select("doc.doc_id", held_out("doc.doc_id", 10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word sequences."""
    return ngram_join.join_similar(_table(spark, data_dir, "documents", "doc_id", "text"), n=5, percent=80)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text, by the
    model in the folder that TOKENIZER_DIR names."""
    model = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.encode(_table(spark, data_dir, "documents", "doc_id", "text"), model)
    same = pieces.decode(F.col("ids"), model) == F.coalesce("doc.text", F.lit(""))
    return found.select("doc.doc_id", "ids", same.alias("restored"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten documents or more share, with a
    digest of what is kept."""
    found = line_dedup.drop_common_lines(_table(spark, data_dir, "documents", "doc_id", "text"), documents=10)
    return found.select("doc.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster of 40, its squared distance from the centroid
    and the inertia of the cluster and of all."""
    vectors = _table(spark, data_dir, "embeddings", "vec_id", "embedding")
    found, centroids = clustering.cluster(vectors, k=40, rounds=5, size=64, seed=2)
    found = materialise(found, "clusters")
    digests = spark.createDataFrame([(i, clustering.centroid_digest(c)) for i, c in enumerate(centroids)], "cluster long, centroid_sha256 string")
    # One row per cluster.
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = inertia.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())).join(digests, "cluster")
    return found.join(F.broadcast(inertia), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
