"""Quality rules from how a public vocabulary splits a text.

A vocabulary made from ordinary text needs few tokens for ordinary text. Shouted words, stray symbols and
tables need more, repeat a few tokens, or fall back to single bytes. Each document is measured by characters
per token, the share of byte tokens and the entropy of its tokens, and compared with documents of its own
language, or script where no language is given, and length: what lies far outside their quartiles is rejected.
Plain rules on the number of words and on repeated passages come first.
"""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts
from ridecast.session import new_work_dir
from ridecast.sources.files import written

MIN_WORDS = 20
#: Words of a window; what lies in windows found again in the same text counts as repeated.
WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"

#: How many times the distance between the quartiles a measure may lie outside them,
REACH = 2.0
#: and the least distance assumed: a share of the median, or of all tokens for bytes.
LEAST_SPREAD = {"chars_per_token": 0.03, "byte_share": 0.01, "token_entropy": 0.03}

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens"]
SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("lang", pa.string()), *[(c, pa.int64()) for c in COUNTS], *[(m, pa.float64()) for m in LEAST_SPREAD]]
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found twice or more."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for i in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(runs)]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    change = np.zeros(len(words) + 1, np.int64)
    change[: len(runs)] += again
    change[window:] -= again
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def script(text: str) -> str | None:
    """The script of most letters, as its Unicode names begin; ``None`` without letters."""
    characters, counts = np.unique(np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True)
    scripts: dict[str, int] = {}
    for character, count in zip(map(chr, characters.tolist()), counts.tolist()):
        if character.isalpha():
            name = unicodedata.name(character, "OTHER").split()[0]
            scripts[name] = scripts.get(name, 0) + count
    return max(sorted(scripts), key=scripts.__getitem__) if scripts else None


class Vocabulary:
    """What a sentence-piece vocabulary tells about texts."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.pieces.is_byte(i) for i in range(self.pieces.get_piece_size())])

    def measure(self, text: str) -> tuple[int, float, float, float]:
        """Tokens, characters per token, share of byte tokens and entropy of tokens in bits."""
        ids = np.array(self.pieces.encode(text, num_threads=1), np.int64)
        if not len(ids):
            return 0, 0.0, 0.0, 0.0
        tokens, counts = np.unique(ids, return_counts=True)
        share = counts / len(ids)
        return len(ids), len(text) / len(ids), float(share[self.is_byte[tokens]].sum()), float(-share @ np.log2(share))


@lru_cache(maxsize=1)
def vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def measures(text: str, known: Vocabulary) -> tuple:
    """All counts and measures of one text, in the order of ``SCHEMA``."""
    words = text.encode().split()  # bytes are parted at ASCII white space only
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    symbols = sum(map(text.count, SYMBOLS))
    n_tokens, *shares = known.measure(text)
    word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    return (len(words), word_chars, symbols, len(lines) - len(set(lines)), repeated_words(words), n_tokens, *shares)


def measure_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """One row of counts and measures per document, with its language or else its script as ``lang``.
    A null text is measured like an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary(model)
        for batch in parts(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            langs = [lang or script(text) for lang, text in zip(batch.column(2).to_pylist(), texts)]
            columns = [batch.column(0), langs, *zip(*[measures(t, known) for t in texts])]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    schema = "doc_id long, lang string, " + ", ".join(f"{c} long" for c in COUNTS) + "".join(f", {m} double" for m in LEAST_SPREAD)
    return docs.select(F.col("doc_id").cast("long"), "text", lang.alias("lang")).mapInArrow(run, schema)


def base_failed() -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def length_class() -> Column:
    """The power of two up to the number of words, as entropy grows with length."""
    return F.length(F.bin("n_words"))


def bands(measured: DataFrame) -> DataFrame:
    """The lowest and highest accepted value of each measure per language and length class.

    Texts that fail the base rules are left out, and copies, which have equal measures, count once, so that a
    text repeated very often doesn't narrow the band. Measures are rounded, which bounds how many values a
    group has: its quartiles are exact, and need little memory."""
    rounded = [F.round(m, 3).alias(m) for m in LEAST_SPREAD]
    texts = measured.where(~base_failed()).select("lang", length_class().alias("length_class"), "n_words", *rounded).distinct()
    quartiles = [F.percentile(m, F.array(*map(F.lit, (0.25, 0.5, 0.75)))).alias(m) for m in LEAST_SPREAD]
    found = texts.groupBy("lang", "length_class").agg(*quartiles)
    limits = []
    for m, least in LEAST_SPREAD.items():
        low, middle, high = (F.col(m)[i] for i in range(3))
        spread = REACH * F.greatest(high - low, F.lit(least) if m == "byte_share" else least * middle)
        limits += [(low - spread).alias(f"least_{m}"), (high + spread).alias(f"most_{m}")]
    return found.select(F.col("lang").alias("band_lang"), F.col("length_class").alias("band_class"), *limits)


def judged_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts, measures and verdict of every document (``doc_id``, ``text``, ``lang`` if there is one).

    ``base_failed`` is true for texts under ``MIN_WORDS`` words and for those with more than
    ``MAX_REPEATED_PERCENT`` percent of their words in repeated windows. ``kept`` is false for them and for
    texts outside the band of their language and length. Null and empty texts fail; so does every text without
    words. Repeated rows are judged alike, a null ``doc_id`` stays null, other columns are not read, and an
    empty table gives no rows. Texts are measured once; the measures, a row per document, are saved under the
    shared folder, as the bands need all of them before the first verdict."""
    spark = docs.sparkSession
    measured = written(spark, measure_documents(docs, model), f"{new_work_dir(spark, 'fertility')}/measured")
    joined = measured.join(
        bands(measured), F.col("lang").eqNullSafe(F.col("band_lang")) & (length_class() == F.col("band_class")), "left"
    )
    inside = F.lit(True)
    for m in LEAST_SPREAD:
        inside = inside & F.round(m, 3).between(F.col(f"least_{m}"), F.col(f"most_{m}"))
    return joined.select(
        *measured.columns, base_failed().alias("base_failed"), (~base_failed() & F.coalesce(inside, F.lit(False))).alias("kept")
    )


def judged_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document with its word, symbol, line and repetition counts and whether it is kept."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    judged = judged_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), model)
    first = ["doc_id", *COUNTS[:-1], "base_failed", "kept"]
    return judged.select(*first, "lang", "n_tokens", *LEAST_SPREAD)
