"""Passages repeated across documents, found by content-defined chunking.

A gear rolling hash over the last 16 bytes decides where chunks end, so that the same passage is cut
alike wherever it stands and an insertion moves no later cut. Chunks are compared by digest; unbroken
runs of chunks that an earlier document has too are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ridecast.llm.batches import parts
from ridecast.session import new_work_dir
from ridecast.sources.files import written

#: Mean bytes of a chunk: small against a passage, so that several whole chunks lie inside it.
CHUNK_BYTES = 32
#: Bytes that a run of repeated chunks must have. A passage loses about a chunk at either end.
PASSAGE_BYTES = 160
#: Bytes the rolling hash depends on.
WINDOW = 16
#: How far a cut moves to the edge of a word. Where none is as near, as in Chinese or Thai, it stays.
WORD_BYTES = 64
#: Passages that are broadcast to where their texts are; for more, texts are shuffled instead.
BROADCAST_PASSAGES = 500_000

GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, np.uint16)


def chunk_ends(data: np.ndarray, chunk_bytes: int = CHUNK_BYTES) -> np.ndarray:
    """Where the chunks of a text's UTF-8 bytes end. A character is never cut."""
    rolling = GEAR[data]
    for width in (1, 2, 4, 8):  # doubles the bytes that each sum spans; 16 shifts empty a 16-bit sum
        rolling[width:] += rolling[:-width] << np.uint16(width)
    cut = rolling[:-1] < (1 << 16) // chunk_bytes
    cut &= (data[1:] & 0xC0) != 0x80
    cut[: WINDOW - 1] = False
    return np.append(np.flatnonzero(cut) + 1, len(data))


def chunks(docs: DataFrame) -> DataFrame:
    """One row per chunk of every text: ``digest, doc_id, start, size``, in bytes of UTF-8."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            ids, digests, starts, counts = batch.column(0).to_numpy(zero_copy_only=False), [], [], []
            ends = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                end = chunk_ends(np.frombuffer(text, np.uint8)) if text else np.empty(0, np.int64)
                start = np.r_[0, end[:-1]] if len(end) else end
                digests += [xxh3_64_intdigest(text[a:b]) for a, b in zip(start.tolist(), end.tolist())]
                starts.append(start)
                ends.append(end)
                counts.append(len(end))
            start = np.concatenate([*starts, np.empty(0, np.int64)])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.array(digests, np.uint64).view(np.int64)),
                    pa.array(np.repeat(ids, counts)),
                    pa.array(start.astype(np.int32)),
                    pa.array((np.concatenate([*ends, start[:0]]) - start).astype(np.int32)),
                ],
                ["digest", "doc_id", "start", "size"],
            )

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(cut, "digest long, doc_id long, start int, size int")


def repeated_passages(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that a document with a smaller ``doc_id`` has too.

    One row per passage: ``doc_id``, ``start`` and ``size`` in bytes of the text's UTF-8, and
    ``first_doc``, the smallest id that shares a chunk of it. What a text repeats from itself does not
    count, and neither do rows that repeat a ``doc_id``, nor a null ``doc_id`` or text. Other columns
    are not read; an empty table gives no rows.

    A common chunk is counted by task before it is shuffled, and joined, never gathered."""
    pieces = chunks(docs)
    shared = pieces.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    shared = shared.where("first_doc < last_doc").select("digest", "first_doc")
    repeats = pieces.join(shared, "digest").where("first_doc < doc_id").select("doc_id", "start", "size", "first_doc")
    order = Window.partitionBy("doc_id").orderBy("start")
    fresh = F.coalesce(F.lag(F.col("start") + F.col("size")).over(order) < F.col("start"), F.lit(True))
    runs = repeats.distinct().withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(order))
    return (
        runs.groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.sum("size").alias("size"), F.min("first_doc").alias("first_doc"))
        .where(F.col("size") >= passage_bytes)
        .drop("run")
    )


def without_spans(text: str | None, starts: list[int] | None, sizes: list[int] | None) -> str | None:
    """``text`` without the given spans of its UTF-8 bytes, which cut no character. A word that a span cuts
    stays whole, unless its edge is more than ``WORD_BYTES`` away."""
    if not text or not starts:
        return text
    data, kept, at = text.encode(), [], 0

    def edge(i: int) -> bool:
        return i == len(data) or data[i - 1 : i].isspace() or data[i : i + 1].isspace()

    for start, size in sorted(zip(starts, sizes)):
        end = start + size
        after = range(start, min(start + WORD_BYTES + 1, end))
        start = next((i for i in after if i == 0 or data[i - 1 : i].isspace()), start)
        end = next((i for i in range(end, max(end - WORD_BYTES - 1, start), -1) if edge(i)), end)
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(docs: DataFrame, passage_bytes: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with repeated passages cut from all texts but the first that has them.

    Every row and column stays; ``n_chars``, where there is one, follows the new texts."""
    spark = docs.sparkSession
    found = written(spark, repeated_passages(docs, passage_bytes), new_work_dir(spark, "passages"))
    spans = found.groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list("start").alias("cut_starts"), F.collect_list("size").alias("cut_sizes")
    )
    if found.count() <= BROADCAST_PASSAGES:
        spans = F.broadcast(spans)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            columns = dict(zip(names, batch.column(0).flatten()))
            found = [c.to_pylist() for c in (columns["text"], batch.column(1), batch.column(2))]
            texts = [without_spans(*row) for row in zip(*found)]
            columns["text"] = pa.array(texts, pa.string())
            if "n_chars" in columns:
                lengths = zip(texts, found[1], columns["n_chars"].to_pylist())
                columns["n_chars"] = pa.array([len(t) if cuts and t is not None else n for t, cuts, n in lengths], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names)

    # Rows travel as one column, so that no name of theirs can clash with those of the spans.
    rows = docs.select(F.struct("*").alias("row")).join(spans, F.col("row.doc_id") == F.col("cut_id"), "left")
    return rows.select("row", "cut_starts", "cut_sizes").mapInArrow(cut, docs.schema)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the documents that an earlier document has too."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
