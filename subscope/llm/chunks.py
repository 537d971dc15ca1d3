"""Corpus-wide counts of word sequences without a row per word.

Documents are dealt into chunks of a few megabytes of text by a hash.  Each
chunk names every sequence it holds once, with its local count, so a sequence
that occurs in a third of all documents costs one entry per chunk and no group
grows with a hot key.  The entries travel as packed 64-bit keys, one row per
chunk and key range; :func:`tally` adds them up and answers each chunk with
the corpus-wide totals of its own keys.  The answers meet the documents again
by chunk: Spark plans the exchange of the documents once and reuses it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subscope.llm.words import text_slices

CHUNK_BYTES = 8 << 20

ENTRIES = "_range int, _chunk int, keys binary, counts binary"
ANSWERS = "_chunk int, keys binary, counts binary"


def count_chunks(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> int:
    """The number of chunks for all texts, one per core at least."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(size // chunk_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism)


def by_chunk(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``(_chunk, doc)``, where ``doc`` is the whole input row, and the number
    of chunks.  Equal rows fall into one chunk; a null text weighs nothing."""
    chunks = count_chunks(docs, text, chunk_bytes)
    first = docs.columns[0]
    return docs.select(
        F.pmod(F.xxhash64(F.col(first), F.col(text)), F.lit(chunks)).cast("int").alias("_chunk"),
        F.struct("*").alias("doc"),
    ), chunks


def packed(docs: DataFrame, text: str = "text", chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``(_chunk, docs)``: neighbouring rows in one compressed value, which
    :func:`unpack` reads.  An exchange of it takes about 60 % of the disk that
    single rows take.

    A chunk's number depends on its content: when a lost task runs again and
    gets its rows in another order, no answer to other rows fits its chunks.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made, held = TaskContext.get().partitionId(), 0, []

        def chunk() -> pa.RecordBatch:
            sink, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
            with pa.ipc.new_stream(sink, held[0].schema, options=options) as out:
                for rows in held:
                    out.write_batch(rows)
            data = sink.getvalue().to_pybytes()
            number = blake2b(data, digest_size=8, salt=task.to_bytes(8) + made.to_bytes(8)).digest()
            return pa.RecordBatch.from_arrays([pa.array([int.from_bytes(number, signed=True)]), pa.array([data], pa.binary())], ["_chunk", "docs"])

        for batch in batches:
            for a, b in text_slices(batch.column("doc").field(text).fill_null(""), chunk_bytes):
                held.append(batch.slice(a, b - a))
                if sum(rows.nbytes for rows in held) > chunk_bytes // 2:
                    yield chunk()
                    made, held = made + 1, []
        if held:
            yield chunk()

    return docs.select(F.struct("*").alias("doc")).mapInArrow(pack, "_chunk long, docs binary")


def unpack(packs: pa.Table) -> pa.Array:
    """The rows of a chunk of :func:`packed`."""
    found = [pa.ipc.open_stream(value.as_buffer()).read_all() for value in packs.column("docs")]
    return column(pa.concat_tables(found), "doc")


def rows_with(chunked: DataFrame, more: str) -> StructType:
    """Schema of ``doc`` followed by the columns of ``more``."""
    return StructType([chunked.schema["doc"], *StructType.fromDDL(more)])


def column(table: pa.Table, name: str) -> pa.Array:
    """One column of a group as a single array."""
    found = table.column(name)
    return found.chunk(0) if found.num_chunks == 1 else pa.concat_arrays(found.chunks) if found.num_chunks else pa.array([], found.type)


def field(table: pa.Table, name: str) -> pa.Array:
    """One field of the ``doc`` column."""
    return column(table, "doc").field(name)


def count_keys(keys: list[np.ndarray], counts: list[np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with their counts."""
    every = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
    if counts is None:
        found, n = np.unique(every, return_counts=True)
        return found, n.astype(np.int64)
    found, which = np.unique(every, return_inverse=True)
    weights = np.concatenate(counts) if counts else np.zeros(0)
    return found, np.bincount(which, weights=weights, minlength=len(found)).astype(np.int64)


def entries(chunk: int, keys: np.ndarray, counts: np.ndarray, ranges: int) -> pa.Table:
    """Rows of :data:`ENTRIES` for the sorted distinct ``keys`` of one chunk."""
    of = ((keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
    cuts = np.flatnonzero(np.r_[True, of[1:] != of[:-1], True]) if len(of) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "_range": pa.array([int(of[a]) for a, _ in spans], pa.int32()),
        "_chunk": pa.array([chunk] * len(spans), pa.int32()),
        "keys": pa.array([keys[a:b].tobytes() for a, b in spans], pa.binary()),
        "counts": pa.array([np.minimum(counts[a:b], 2**31 - 1).astype(np.int32).tobytes() for a, b in spans], pa.binary()),
    })


def tally(given: DataFrame, least: int = 2, mark_first: bool = False) -> DataFrame:
    """:data:`ANSWERS` with the total of every key that reaches ``least``.

    With ``mark_first`` the chunk with the smallest number among those that hold
    a key gets the total as a negative number.
    """

    def add(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys")]
        counts = [np.frombuffer(x.as_buffer(), np.int32) for x in table.column("counts")]
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(which, weights=np.concatenate(counts)).astype(np.int64)[which]
        if mark_first:
            holder = np.repeat(table.column("_chunk").to_numpy(), [len(k) for k in keys])
            first = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(first, which, holder)
        out, at = [], 0
        for chunk, mine in zip(table.column("_chunk").to_pylist(), keys):
            sums = total[at : at + len(mine)]
            at += len(mine)
            kept = sums >= least
            if mark_first:
                sums = np.where(first[which[at - len(mine) : at]] == chunk, -sums, sums)
            if kept.any():
                out.append((chunk, mine[kept].tobytes(), sums[kept].tobytes()))
        return pa.table([pa.array([x[i] for x in out], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], names=["_chunk", "keys", "counts"])

    return given.groupBy("_range").applyInArrow(add, ANSWERS)


def answered(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a chunk's answers and their totals."""
    keys = np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("keys"))])
    counts = np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(x.as_buffer(), np.int64) for x in table.column("counts"))])
    order = np.argsort(keys)
    return keys[order], counts[order]


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Value of each wanted key in a sorted table, 0 where it is absent."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def among(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which of the wanted keys a sorted list holds."""
    return look_up(keys, np.ones(len(keys), np.int8), wanted).astype(bool)


def together(chunked: DataFrame, answers: DataFrame, work: Callable[[pa.Table, pa.Table], pa.Table], schema: str | StructType) -> DataFrame:
    """Run ``work`` on each chunk's documents and its answers."""
    return chunked.groupBy("_chunk").cogroup(answers.groupBy("_chunk")).applyInArrow(work, schema)
