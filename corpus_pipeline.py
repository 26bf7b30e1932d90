"""From raw documents to training sequences: known languages, one of each group of near copies, no repeated
passages, packed.

Each stage is a function of (spark, docs, data_dir) that works on all that the stage before kept; its result is
written as Parquet in the shared folder and read again, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridecast.llm.language import in_known_languages
from ridecast.llm.packing import pack_documents
from ridecast.llm.passage_dedup import without_repeats
from ridecast.llm.simhash import without_near_copies
from ridecast.session import new_work_dir
from ridecast.sources.files import written


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return in_known_languages(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by three bits or fewer."""
    return without_near_copies(docs, shingle_words=3, distance=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each repeated passage left only in the first that has it."""
    return without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 2,048 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return pack_documents(docs, f.read())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; the packed sequences."""
    base = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, data_dir), f"{base}/{name}")
    return docs
