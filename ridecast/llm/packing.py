"""Hierarchical packing of documents into training sequences.

Every document becomes token ids and one end id. Whole windows of the longest context are cut off
first; what remains is routed to the shortest context that holds it. Each context is packed by
itself, longest first, and the gaps of its windows are filled from the shorter ones, by a whole
remainder where one fits and by a cut one otherwise. Only the last tokens of a task, fewer than the
shortest context, need padding.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts
from ridecast.llm.byte_level import byte_level

CONTEXTS = (64, 128, 256, 512, 1024, 2048)
#: Tokens of remainders that a task gathers before it packs them.
POOL_TOKENS = 2_000_000
#: Tokens in one step group: every group holds sequences of one context and costs the same.
STEP_TOKENS = 64 * 2048

SCHEMA = (
    "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, "
    "offset long, context int, step_group long"
)


class _Packer:
    """Packs the pieces (document, start, ids, tokens of the document) of one task into ``rows``."""

    def __init__(self, contexts: tuple[int, ...], first_id: int):
        self.contexts = sorted(contexts)
        self.longest = self.contexts[-1]
        self.sequence = self.group = first_id
        self.pool: dict[int, list] = defaultdict(list)
        self.lengths = self.pooled = 0  # lengths: bit n is set while a piece of n tokens waits
        self.rows: list[tuple] = []
        self.steps: dict[int, list[int]] = {}  # by context: the open step group and its tokens

    def put(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        self.pool[n].append(piece)
        self.lengths |= 1 << n
        self.pooled += n

    def take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` tokens."""
        n = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if n < 1:
            return None
        piece = self.pool[n].pop()
        if not self.pool[n]:
            self.lengths ^= 1 << n
        self.pooled -= n
        return piece

    def close(self, pieces: list[tuple], context: int) -> None:
        """One finished sequence; its pieces follow one another without gaps."""
        step = self.steps.get(context)
        if not step or step[1] + context > STEP_TOKENS:
            step = self.steps[context] = [self.group, 0]
            self.group += 1
        step[1] += context
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            self.rows.append((doc, start, n, ids, total, self.sequence, offset, context, step[0]))
            offset += n
        self.sequence += 1

    def add(self, doc: int | None, ids: bytes) -> None:
        total, size = len(ids) // 4, 4 * self.longest
        whole = len(ids) - len(ids) % size
        for i in range(0, whole, size):
            self.close([(doc, i // 4, ids[i : i + size], total)], self.longest)
        if len(ids) > whole:
            self.put((doc, whole // 4, ids[whole:], total))

    def fill(self, context: int) -> None:
        """One full window: the longest piece that fits, again and again, then a cut one."""
        window, gap = [], context
        while gap:
            piece = self.take(gap)
            if piece is None:  # all that wait are longer than the gap
                doc, start, ids, total = self.take(self.longest)
                piece = (doc, start, ids[: 4 * gap], total)
                self.put((doc, start + gap, ids[4 * gap :], total))
            window.append(piece)
            gap -= len(piece[2]) // 4
        self.close(window, context)

    def pack(self) -> None:
        """Fill windows from the longest context down, each while pieces routed to it wait. Fewer
        tokens than the longest context stay, for the next documents."""
        for shorter, context in reversed(list(zip([0, *self.contexts], self.contexts))):
            routed = ((1 << (context - shorter)) - 1) << (shorter + 1)
            while self.lengths & routed and self.pooled >= context:
                self.fill(context)

    def finish(self) -> None:
        """Pack everything: the tokens left fill one window of each context that they can, and
        fewer than the shortest context remain for a last, padded sequence."""
        self.pack()
        for context in reversed(self.contexts):
            while self.pooled >= context:
                self.fill(context)
        if self.pooled:
            self.close([p for pieces in self.pool.values() for p in pieces], self.longest)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, schema)], schema=schema)


ARROW_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("tokens", pa.binary()),
     ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("context", pa.int32()),
     ("step_group", pa.int64())]
)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, end_id: int = 1, contexts: tuple[int, ...] = CONTEXTS
) -> DataFrame:
    """Pack all documents (``doc_id``, ``text``) into sequences of at most ``max(contexts)`` tokens.

    One row per piece of a document: where it starts in the document's ids, its ids (``tokens``,
    little-endian unsigned 32-bit), the sequence that holds it and its offset there. Each id lies in
    exactly one piece. A sequence is full, that is, it has as many tokens as its ``context``, except
    for at most one per task, which is to be padded. ``step_group`` gathers sequences of one context
    with equal numbers of tokens; the last group of each context and task may be smaller.

    A null or empty text is the end id alone. Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, other columns are not read, and an empty table gives no rows. Tasks pack
    what they read, so nothing is shuffled, and hold ``POOL_TOKENS`` tokens plus one batch.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level(tokenizer_json)
        packer = _Packer(contexts, TaskContext.get().partitionId() << 33)
        for batch in parts(batches):
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                packer.add(doc, encode.ids(text or "").tobytes() + end)
            if packer.pooled >= POOL_TOKENS:
                packer.pack()
            if len(packer.rows) >= 2000:
                yield _table(packer.rows, ARROW_SCHEMA)
                packer.rows.clear()
        packer.finish()
        for i in range(0, len(packer.rows), 2000):
            yield _table(packer.rows[i : i + 2000], ARROW_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens, with a checksum of each piece."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    pieces = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_json)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context", "step_group",
    )
