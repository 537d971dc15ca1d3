"""Removal of lines that many documents share, such as menus and licence notes.

Lines are exploded in a normal form and hashed, and the documents that hold
each hash are counted.  Lines over the threshold lose their places in every
document, and the rest is put together again by position.  The text itself
moves once, to meet the list of places that its document loses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscope.llm.tables import materialise

# Space and the controls U+0009 to U+000D, cut off at both ends of a line.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """Lines with the same key are the same line: white space at both ends and
    the case of A-Z do not count."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def _hashes(*values: Column) -> list[Column]:
    """128 bits in two columns."""
    return [F.xxhash64(*values).alias("h"), F.xxhash64(F.lit(1), *values).alias("g")]


def _lines(text: str) -> Column:
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def common_lines(docs: DataFrame, documents: int, length: int = 1, text: str = "text") -> DataFrame:
    """Hashes ``h, g`` of the line keys of at least ``length`` code points that
    stand in at least ``documents`` rows.  Tasks count before they shuffle, so
    a line of every document is one row per task."""
    keys = F.array_distinct(F.transform(_lines(text), line_key))
    held = docs.select(F.explode(keys).alias("key")).where(F.length("key") >= length)
    return held.select(*_hashes(F.col("key"))).groupBy("h", "g").count().where(F.col("count") >= documents).select("h", "g")


def drop_common_lines(docs: DataFrame, documents: int, length: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row as ``doc`` with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A text is split at line feeds; a null or empty one is one empty line.  Each
    row counts as one document, repeated rows included.  Lines that stay keep
    their own spelling and are joined by line feeds; where all go, ``kept_text``
    is empty.
    """
    common = materialise(common_lines(docs, documents, length, text), "common-lines")
    place = [c.alias(n) for c, n in zip(_hashes(F.col(key), F.col(text)), ("p", "q"))]
    # Hashed in a step of its own, once for each text and not for each line.
    lines = docs.select(*place, F.col(text).alias("text")).select("p", "q", F.posexplode(_lines("text")).alias("at", "line"))
    lines = lines.select("p", "q", (F.col("at") + 1).alias("at"), *_hashes(line_key(F.col("line"))))
    lost = lines.join(common, ["h", "g"]).groupBy("p", "q").agg(F.collect_set("at").alias("lost"))
    found = docs.select(*place, F.struct("*").alias("doc")).join(lost, ["p", "q"], "left")
    # The lines leave an explode as a column of their own; as an expression
    # they would be split again for every line that is looked up.
    found = found.select("doc", "lost", F.explode(F.array(_lines(f"doc.`{text}`"))).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(1), F.size("lines")), F.col("lost"))
    return found.select(
        "doc",
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("lost").isNull(), F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda at: F.element_at(F.col("lines"), at)), "\n"))
        .alias("kept_text"),
    )
