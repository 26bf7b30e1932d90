"""Byte-level byte-pair encoding in linear time, and decoding.

An automaton finds every vocabulary token inside a piece of text. From the left, the longest token that
may follow the one before is taken; where none may, the search goes back one token. Two tokens may follow
one another if merging their joined bytes gives back the same two, which is remembered for each pair. A
sequence in which all neighbours may do so is exactly what merging the whole piece by rank yields.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts

#: Contractions, words, numbers, other signs and white space, each encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece reaches over a space before a non-space from its left.
WORD_GAP = re.compile(r" (?=\S)")
#: Words, pieces and token pairs that a Python process remembers of each.
KNOWN = 400_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and ranks from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}  # without the space before them
        self.follows: dict[tuple[int, int], bool] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids by merging the lowest-ranked neighbours again and again; for short pieces."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 60:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def may_follow(self, before: int | None, token: int) -> bool:
        """Whether merging keeps the two tokens apart and whole (or, at the start, the one whole)."""
        known = self.follows.get((before, token))
        if known is None:
            if len(self.follows) >= KNOWN:
                self.follows.clear()
            pair = [token] if before is None else [before, token]
            known = self.follows[before, token] = self.merge(b"".join(map(self.tokens.get, pair))) == pair
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None and self.may_follow(None, whole):
            return [whole]
        untried: list[list] = [[] for _ in piece]  # by start: the tokens found there, longest last
        for end, (rank, size) in self.automaton.iter(piece.decode("latin-1")):
            untried[end + 1 - size].append((rank, size))
        ids: list[int] = []
        starts: list[int] = []
        at = 0
        while at < len(piece):
            # A start from which no token led to the end stays empty, so no start is searched twice.
            while untried[at]:
                rank, size = untried[at][-1]
                if (at + size == len(piece) or untried[at + size]) and self.may_follow(ids[-1] if ids else None, rank):
                    ids.append(rank)
                    starts.append(at)
                    at += size
                    break
                untried[at].pop()
            else:
                ids.pop()
                at = starts.pop()
                untried[at].pop()
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        first, *rest = WORD_GAP.split(text)
        known = self.words.get
        return b"".join([self.encode_word(first), *[known(w) or self.learn(w) for w in rest]])

    def encode_word(self, word: str) -> bytes:
        """Ids of text that no piece of the split pattern leaves."""
        ids = []
        for piece in self.split.findall(word):
            found = self.pieces.get(piece)
            if found is None:
                if len(self.pieces) >= KNOWN:
                    self.pieces.clear()
                found = self.pieces[piece] = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
            ids.append(found)
        return b"".join(ids)

    def learn(self, word: str) -> bytes:
        if len(self.words) >= KNOWN:
            self.words.clear()
        ids = self.words[word] = self.encode_word(" " + word)
        return ids

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def byte_pairs(rank_lines: bytes) -> BytePairs:
    """One encoder for all tasks of a Python process, so that later tasks know what earlier ones met."""
    return BytePairs(read_ranks(rank_lines))


def encode_documents(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """Token ids of every whole text, and the bytes they decode to: ``doc_id, ids, decoded``, with ids as
    little-endian unsigned 32-bit integers. A null text is encoded like an empty one, to no ids. Rows
    repeat as in ``docs``, whose other columns are not read; an empty table gives no rows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(rank_lines)
        for batch in parts(batches):
            ids = [pairs.encode(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ids, pa.binary()), pa.array(map(pairs.decode, ids), pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    found = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
