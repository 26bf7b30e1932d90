"""Near-duplicate documents by 64-bit SimHash fingerprints, linked by meeting in the middle.

Two fingerprints within ``distance`` bits differ by at most half of it, rounded down, in their upper
or in their lower 32 bits. So every distinct fingerprint emits, for each half, all variants within half
the distance; fingerprints that meet at a variant are compared on all 64 bits, and no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridecast.llm.batches import parts
from ridecast.llm.graphs import components, forest
from ridecast.session import new_work_dir
from ridecast.sources.files import written

#: Fingerprints sharing one half beyond which the comparisons at that half are split over tasks.
HOT_HALF = 2000
#: Pairs compared at once in a task.
PAIRS_AT_ONCE = 2_000_000
#: Shingles whose bits are counted at once in a task.
SHINGLES_AT_ONCE = 200_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of lower-cased words: a bit is set if more than half of the shingles' XXH64 values
    (seed 42) have it. Texts with fewer words are one shingle; without words, the result is 0."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        part = hashes[i : i + SHINGLES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its fingerprint as a signed long, one row per row of ``docs``."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            prints = pa.array([fingerprint(t or b"", shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _flips(radius: int) -> list[int]:
    """Masks that change at most ``radius`` of 32 bits."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(32), r)]


def _halves(prints: DataFrame) -> DataFrame:
    """Each fingerprint twice, with its lower and its upper half; bit 32 tells the halves apart."""
    low = F.col("fingerprint").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("fingerprint", 32).bitwiseOR(1 << 32)
    return prints.select("fingerprint", F.explode(F.array(low, high)).alias("half"))


def _near(halves: DataFrame, radius: int) -> DataFrame:
    """Every half once for each of its variants."""
    flips = F.array(*map(F.lit, _flips(radius))).cast("array<long>")
    return halves.withColumn("flip", F.explode(flips)).withColumn("variant", F.col("half").bitwiseXOR(F.col("flip")))


def _hot_variants(halves: DataFrame, radius: int, path: str) -> DataFrame:
    """Variants near a half that more than ``HOT_HALF`` fingerprints share, and into how many blocks
    their fingerprints are to be split. Written, so that Spark knows how small this table is."""
    hot = halves.groupBy("half").count().where(F.col("count") > HOT_HALF)
    blocks = _near(hot, radius).groupBy("variant").agg(F.ceil(F.sum("count") / HOT_HALF).alias("blocks"))
    return written(halves.sparkSession, blocks, path)


def _split(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Fingerprints at hot variants in blocks: each task compares one block's own halves with one
    block of all, and together they compare the same pairs as a single task would."""
    at = rows.join(hot, "variant").withColumn("part", F.expr("pmod(xxhash64(fingerprint), blocks)"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    centres = at.where("own = 1").withColumn("other", other).withColumn("block", F.expr("part * blocks + other"))
    around = at.withColumn("own", F.lit(0).cast("long")).withColumn("other", other)
    around = around.withColumn("block", F.expr("other * blocks + part"))
    return centres.select(rows.columns).union(around.select(rows.columns))


def _links(rows: np.ndarray, distance: int) -> pa.RecordBatch:
    """Links between own halves and all fingerprints with the same variant and block, thinned to a
    forest. ``rows``: variant, block, own, fingerprint, sorted by the first two."""
    prints = rows[:, 3]
    starts = np.flatnonzero(np.r_[True, (rows[1:, :2] != rows[:-1, :2]).any(axis=1)])
    sizes = np.diff(np.r_[starts, len(rows)])
    run = np.repeat(np.arange(len(starts)), sizes)
    centres = np.flatnonzero((rows[:, 2] == 1) & (sizes[run] > 1))
    reach = np.cumsum(sizes[run[centres]])
    low, high = [prints[:0]], [prints[:0]]
    for k in range(0, int(reach[-1]) if len(reach) else 0, PAIRS_AT_ONCE):
        some = centres[slice(*np.searchsorted(reach, [k, k + PAIRS_AT_ONCE], "right"))]
        size = sizes[run[some]]
        a = np.repeat(some, size)
        b = np.arange(len(a)) + np.repeat(starts[run[some]] - np.cumsum(size) + size, size)
        apart = np.bitwise_count(prints[a].view(np.uint64) ^ prints[b].view(np.uint64))
        near = (apart > 0) & (apart <= distance)
        label = forest(len(rows), a[near], b[near])
        child = np.flatnonzero(label != np.arange(len(rows)))
        low.append(prints[label[child]])
        high.append(prints[child])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(low)), pa.array(np.concatenate(high))], ["a", "b"])


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` that join all distinct fingerprints within ``distance`` bits, directly or by way
    of others that are as near. ``prints`` is one column, ``fingerprint``, without repeats."""
    radius = distance // 2
    halves = _halves(prints)
    hot = _hot_variants(halves, radius, new_work_dir(prints.sparkSession, "simhash"))
    rows = _near(halves, radius).select(
        "variant", F.lit(0).cast("long").alias("block"), (F.col("flip") == 0).cast("long").alias("own"), "fingerprint"
    )
    rows = rows.join(hot, "variant", "left_anti").union(_split(rows, hot))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = np.empty((0, 4), np.int64)
        for batch in batches:
            waiting = np.concatenate([waiting, np.stack([c.to_numpy() for c in batch.columns], axis=1)])
            ended = np.flatnonzero((waiting[:, :2] != waiting[-1, :2]).any(axis=1))
            if len(ended):
                yield _links(waiting[: ended[-1] + 1], distance)
                waiting = waiting[ended[-1] + 1 :]
        if len(waiting):
            yield _links(waiting, distance)

    return rows.repartition("variant", "block").sortWithinPartitions("variant", "block").mapInArrow(meet, "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are linked by ``distance`` bits or fewer.

    One row per row of ``docs``: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest ``doc_id`` reachable by links, the document's own included. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Rows with a null ``doc_id`` join groups
    without naming them. Other columns are not read; an empty table gives no rows."""
    spark = docs.sparkSession
    prints = written(spark, fingerprints(docs, shingle_words), new_work_dir(spark, "simhash"))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    roots = components(near_links(classes.select("fingerprint"), distance))
    placed = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_doc", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = placed.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = placed.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest ``doc_id``.

    Rows that repeat this ``doc_id`` are copies too, and one of them stays. Rows with a null
    ``doc_id`` stay, as nothing tells them apart."""
    spark = docs.sparkSession
    ids = near_copies(docs, shingle_words, distance).groupBy("doc_id").agg(
        F.min("component_id").alias("first"), F.count("*").alias("times")
    )
    ids = ids.where("doc_id is not null and (first <> doc_id or times > 1)").select("doc_id", (F.col("first") == F.col("doc_id")).alias("stays"))
    ids = written(spark, ids, new_work_dir(spark, "simhash"))
    repeated = docs.join(ids.where("stays").select("doc_id"), "doc_id", "left_semi")
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").union(repeated.dropDuplicates(["doc_id"])).select(docs.columns)


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document: three-word shingles, at most three differing bits."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
