"""Which tokens of one vocabulary stand for which tokens of another.

Both encodings of a text cover the same bytes. Wherever a token of each ends at the same byte, the text falls
into two groups. Most tokens are followed by their own counterpart at a constant distance in the two lists, so
the lists of end positions are compared along that diagonal in runs of doubling length, which jump over whole
stretches of one-to-one tokens. Where the ends differ, the shorter side advances until they meet again, and
the search goes on along the new diagonal.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.batches import parts
from ridecast.llm.byte_level import ByteLevel
from ridecast.session import new_work_dir
from ridecast.sources.files import written

#: Id pairs that are broadcast to count links; more are joined by shuffle.
BROADCAST_PAIRS = 2_000_000


def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = list(map(len, tokens.values()))
    return sizes


def _written(size: int, sign: str) -> np.ndarray:
    """Every id below ``size`` in decimal digits, with ``sign`` behind it, as eight bytes filled up with zeros."""
    return np.array([f"{i}{sign}".encode() for i in range(size)], "S8").view(np.int64)


class Pieces:
    """Ids of a sentence-piece vocabulary, which puts a space before each text."""

    def __init__(self, model: bytes):
        self.processor = p = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [(i, p.id_to_piece(i)) for i in range(p.get_piece_size())]
        self.bytes = {i: bytes([int(s[3:5], 16)]) if p.is_byte(i) else s.replace("▁", " ").encode() for i, s in names}

    def ids(self, text: str) -> list[int]:
        return self.processor.encode(text, num_threads=1)


def diagonals(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Where two rising lists of end positions, with the same last one, agree.

    Returns the stretches in which token after token of one list ends together with token after token of the
    other: where each stretch starts in ``a`` and in ``b``, and its length."""
    starts, others, lengths = [], [], []
    i = j = 0
    end = len(a)
    while i < end:
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        starts.append(i)
        others.append(j)
        i, j, step = i + 1, j + 1, 1
        while i < end and a[i : i + step] == b[j : j + step]:
            i, j, step = i + step, j + step, 2 * step
        while step > 1:  # the first difference lies within the last step
            step //= 2
            if a[i : i + step] == b[j : j + step]:
                i, j = i + step, j + step
        i = min(i, end)
        lengths.append(i - starts[-1])
    return starts, others, lengths


class Aligner:
    """Aligns the ids of a byte-level and a sentence-piece vocabulary."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self.sides = ByteLevel(tokenizer_json), Pieces(piece_model)
        self.sizes = [_sizes(side.bytes) for side in self.sides]
        # Ids as text, with what follows them inside a group and at its end.
        self.inside = [_written(len(sizes), ",") for sizes in self.sizes]
        self.last = [_written(len(sizes), sign) for sizes, sign in zip(self.sizes, "|;")]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space and the text in both vocabularies; none where they don't give its bytes back."""
        if text:
            whole = (" " + text).encode()
            a, b = self.sides[0].ids(" " + text).astype(np.int64), self.sides[1].ids(text)
            # A byte-level vocabulary can only lose bytes, not change them; the other one may write them anew.
            if self.sizes[0][a].sum() == len(whole) and b"".join(map(self.sides[1].bytes.__getitem__, b)) == whole:
                return a, np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The groups as text, and the ids on either side that end together."""
        ends = [np.cumsum(sizes[ids]).tolist() for sizes, ids in zip(self.sizes, (a, b))]
        starts, others, lengths = map(np.array, diagonals(*ends)) if len(a) else (a, a, a)
        along = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        at_a, at_b = np.repeat(starts, lengths) + along, np.repeat(others, lengths) + along
        ends_a, ends_b = a[at_a], b[at_b]
        # In the text, the tokens of a group follow those of all groups before it, first those of a, then those of b.
        text = np.empty(len(a) + len(b), np.int64)
        before_a, before_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
        text[np.arange(len(a)) + np.repeat(at_b + 1 - before_b, before_a)] = self.inside[0][a]
        text[np.arange(len(b)) + np.repeat(at_a + 1, before_b)] = self.inside[1][b]
        text[at_a + at_b + 1 - before_b] = self.last[0][ends_a]
        text[at_a + at_b + 1] = self.last[1][ends_b]
        return text.tobytes().replace(b"\0", b"")[:-1], ends_a, ends_b


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python process."""
    return Aligner(tokenizer_json, piece_model)


DOCUMENT = pa.schema(
    [("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
     ("groups", pa.string()), ("ids_a", pa.list_(pa.int32())), ("ids_b", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))]
)


def align_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes, digest: bool = False) -> DataFrame:
    """The token groups of every document (``doc_id``, ``text``), one row each.

    ``groups`` writes the ids as ``a1,a2|b1;a3|b2,b3``, or with ``digest`` the SHA-256 of that. ``ids_a``,
    ``ids_b`` and ``links`` hold each pair of ids that ends together in the text, and how often. A text that is
    null or empty, or whose bytes either vocabulary doesn't give back, has no tokens: counts are 0, ``groups``
    is empty. Repeated rows give repeated rows, told apart by ``row``; a null ``doc_id`` stays null, other
    columns are not read, and an empty table gives no rows."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(tokenizer_json, piece_model)
        row = TaskContext.get().partitionId() << 40
        for batch in parts(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = known.encode(text or "")
                groups, ends_a, ends_b = known.groups(a, b)
                pairs, links = np.unique(ends_a << 32 | ends_b, return_counts=True)
                written_out = hashlib.sha256(groups).hexdigest() if digest and groups else groups.decode()
                rows.append((row, doc, len(a), len(b), len(ends_a), written_out, pairs >> 32, pairs & 0xFFFFFFFF, links))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), DOCUMENT)], schema=DOCUMENT)

    schema = (
        "row long, doc_id long, n_a long, n_b long, n_groups long, groups string, ids_a array<int>, ids_b array<int>, links array<int>"
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, schema)


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts, and whether no other pair with its ``b`` is more often."""
    counts = links.groupBy("a", "b").agg(F.sum("n").alias("count"))
    most = F.max("count").over(Window.partitionBy("b"))
    return counts.withColumn("best", F.col("count") == most)


def aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Every document's alignment, and how usual its links are among those of all documents.

    ``n_best`` counts the links whose pair is the most frequent one for its ``b`` id, and ``count_sum`` adds up
    the counts of all links. The alignment is saved once under the shared folder. The table of pairs depends on
    the vocabularies more than on the texts; it is broadcast if it has ``BROADCAST_PAIRS`` rows or fewer."""
    spark = docs.sparkSession
    base = new_work_dir(spark, "alignment")
    aligned = written(spark, align_documents(docs, tokenizer_json, piece_model, digest=True), f"{base}/documents")
    links = aligned.select("row", F.inline(F.arrays_zip("ids_a", "ids_b", "links"))).toDF("row", "a", "b", "n")
    pairs = written(spark, pair_counts(links), f"{base}/pairs")
    if pairs.count() <= BROADCAST_PAIRS:
        pairs = F.broadcast(pairs)
    usual = links.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")
    )
    return aligned.join(usual, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"), F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        F.col("groups").alias("groups_sha256"),
    )


def aligned_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, aligned between a byte-level and a sentence-piece vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        piece_model = f.read()
    return aligned_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json, piece_model)
