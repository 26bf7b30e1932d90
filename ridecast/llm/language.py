"""Language identification by compression.

For each language a zstandard raw-content dictionary holds a sample of its text. A text is compressed
with every dictionary, and the language whose dictionary makes it smallest is the prediction; a narrow
lead over the second means that none really fits.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts

#: Documents sampled for each language's dictionary, and characters taken from each. The sample is
#: all that is fitted; it bounds what the driver collects and what each task holds.
SAMPLE_DOCS = 300
SAMPLE_CHARS = 1000
#: Text is compressed in parts of so many bytes, so that each is small against the dictionary.
PART_BYTES = 2000
#: The lead, as a share of the second smallest size, below which a prediction is rejected.
NARROW = 0.003
#: Bytes of letters below which compression cannot tell languages apart, so no lead is too narrow.
SHORT_BYTES = 100
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")
LEVEL = 6


def letters(text: str | None) -> str:
    """The lower-cased words of a text without digits and punctuation; empty if it has no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower())
    return words if any(map(str.isalpha, words)) else ""


def language_samples(labelled: DataFrame) -> dict[str, str]:
    """A sample of the text of each language in ``labelled`` (``text``, ``lang``), the most frequent
    language first. Only languages are counted over all rows; ``SAMPLE_DOCS`` of them are collected."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    shares = {r["lang"]: min(1.0, SAMPLE_DOCS / r["count"]) for r in counts}
    if not shares:
        return {}
    middle = F.greatest(F.lit(1), (F.char_length("text") - SAMPLE_CHARS) / 2).cast("int")
    rows = labelled.sampleBy("lang", shares, seed=11).select("lang", F.substring("text", middle, F.lit(SAMPLE_CHARS)))
    samples: dict[str, list[str]] = {lang: [] for lang in shares}
    for lang, text in rows.collect():
        samples[lang].append(letters(text))
    return {lang: "".join(sorted(texts)) for lang, texts in samples.items() if any(texts)}


class Classifier:
    """Compares the sizes of a text under one dictionary for each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = list(samples)
        self.compressors = []
        for text in samples.values():
            words = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(LEVEL)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, write_content_size=False))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        """The language, its lead (how much smaller than the second, from 0 to 1) and whether it is
        rejected. On a tie, the language with more labelled documents wins."""
        data = letters(text).encode()
        if not data or not self.languages:
            return UNKNOWN, 0.0, not data
        parts = [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        sizes = [sum(len(c.compress(p)) for p in parts) for c in self.compressors]
        order = sorted(range(len(sizes)), key=sizes.__getitem__)
        lead = 1 - sizes[order[0]] / sizes[order[1]] if len(order) > 1 else 1.0
        return self.languages[order[0]], lead, lead < NARROW and len(data) >= SHORT_BYTES


def identify(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """The language of every text: ``doc_id, lang_pred, score, rejected``.

    ``score`` is the lead over the second language. ``rejected`` marks leads below ``NARROW``, but for
    texts too short to tell, and texts that are null or have no letter, which are ``und`` with score 0.
    Without samples all texts are ``und``. Whole texts count. Rows repeat as in ``docs``, whose other
    columns are not read; an empty table gives no rows."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(samples)
        for batch in parts(batches):
            found = [classify(t.as_py()) for t in batch.column(1)]
            langs, leads, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(leads, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, rejected boolean"
    )


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose language is rejected, learned from their own ``lang`` labels.

    Without any label nothing can be told apart, so all rows with a letter stay."""
    samples = language_samples(docs)

    text = docs.columns.index("text")

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = Classifier(samples)
        for batch in parts(batches):
            yield batch.filter(pa.array([not classify(t.as_py())[2] for t in batch.column(text)], pa.bool_()))

    return docs.mapInArrow(known, docs.schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs, language_samples(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
