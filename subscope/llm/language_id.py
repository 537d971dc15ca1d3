"""Language identification by compression.

Each language has a zstandard dictionary of raw text.  A document is
compressed once with every dictionary; the language whose dictionary leaves
the fewest bytes wins, and a narrow win can be rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscope.llm.chunks import rows_with

# Bounds of the excerpts in a dictionary: different texts per language, characters of each.
SAMPLE_DOCUMENTS = 400
SAMPLE_CHARS = 600

# A dictionary has every word that stands in one of this many texts or more often,
# and in two at least: a single text may have the wrong label.
WORD_TEXTS = 1000

UNDETERMINED = "und"

# Compressed bytes from which a narrow win says something about the text.
SHORT = 200

# Each block of this many bytes is compressed on its own.  A dictionary saves a
# bounded number of bytes, so over a whole long text every lead would vanish.
BLOCK = 1 << 16

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_REPEATED = re.compile(r"\b(\w+)(?: \1\b)+")


def letters(text: str) -> bytes:
    """What is compressed: the words in lower case, without marks and digits
    between them, a word that follows itself only once."""
    return _REPEATED.sub(r"\1", _NOT_LETTERS.sub(" ", text.lower())).encode()


def fit_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionary of every language in ``labelled``.

    It holds the words of all texts of the language, but for those rarer than one
    text in :data:`WORD_TEXTS`, and then excerpts, which show how words follow each
    other.  Excerpts come from the :data:`SAMPLE_DOCUMENTS` different texts with the
    smallest hashes, or all if there are fewer, each from a place that the hash
    decides; rows without text or language are left out.  The most frequent
    language comes first.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    # One row per language, so it fits any task.
    share = known.groupBy("lang", "hash").agg(F.count("*").alias("n")).groupBy("lang").agg(F.sum("n").alias("n"), F.count("*").alias("texts"))
    # Twice as many are drawn as needed, so that enough are left whatever the hashes.
    drawn = F.pmod("hash", F.lit(2**32))
    start = F.pmod(F.xxhash64("hash"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    sample = known.join(F.broadcast(share), "lang").where(drawn < 2.0**32 * 2 * SAMPLE_DOCUMENTS / F.col("texts"))
    sample = sample.select(-F.col("n"), "lang", drawn.alias("drawn"), F.col("text").substr(start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")).distinct()
    texts: dict[str, list[bytes]] = {}
    for row in sorted(sample.collect()):
        if len(found := texts.setdefault(row.lang, [])) < SAMPLE_DOCUMENTS:
            found.append(letters(row.text))
    words = known.select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word")).where("word <> ''")
    counted = words.groupBy("lang", "word").agg(F.count("*").alias("found")).where("found > 1")
    common = counted.join(F.broadcast(share), "lang").where(F.col("found") * WORD_TEXTS >= F.col("n")).select("found", "word", "lang")
    shown = {name: set(b" ".join(found).split()) for name, found in texts.items()}
    rest: dict[str, list[bytes]] = {name: [] for name in texts}
    # The most frequent come last, where a match costs least.
    for row in sorted(common.collect()):
        if (word := row.word.encode()) not in shown[row.lang]:
            rest[row.lang].append(word)
    return {name: b" ".join(rest[name] + found) for name, found in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], margin: float = 0.0, text: str = "text", level: int = 3) -> DataFrame:
    """One row per input row: ``doc`` (the row itself), ``lang_pred``, ``score``
    (0 to 1) and ``rejected``.

    ``score`` weighs each dictionary's result by two to the power of minus its
    bytes and gives the winner's share.  A text that is null or has no letter
    is ``und`` with score 0.  Rejected is what is ``und`` or wins by less than
    ``margin`` of its compressed size, unless that is below :data:`SHORT` bytes,
    where no win can be wide.  Equal sizes go to the first language.
    """
    names = list(dictionaries)
    row = rows_with(docs.select(F.struct("*").alias("doc")), "lang_pred string, score double, rejected boolean")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=level)
            coders.append(zstandard.ZstdCompressor(level=level, dict_data=content, write_content_size=False, write_dict_id=False))
        for batch in batches:
            doc = batch.column("doc")
            preds, scores, rejected = [], [], []
            for value in doc.field(text):
                words = value.as_py()
                if not coders or words is None or not any(c.isalpha() for c in words):
                    found = (UNDETERMINED, 0.0, True)
                else:
                    data = letters(words)
                    blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
                    sizes = np.array([sum(len(c.compress(b)) for b in blocks) for c in coders])
                    best = int(sizes.argmin())
                    gap = np.sort(sizes - sizes[best])
                    found = (names[best], float(1 / np.exp2(-gap.astype(float)).sum()), bool(len(gap) > 1 and sizes[best] >= SHORT and gap[1] < margin * sizes[best]))
                for column, x in zip((preds, scores, rejected), found):
                    column.append(x)
            yield pa.record_batch([doc, pa.array(preds, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], names=row.names)

    return docs.select(F.struct("*").alias("doc")).mapInArrow(work, row)
