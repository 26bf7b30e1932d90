"""Log-probabilities of texts under a log-bilinear neural model.

The score of a word after another is the product of a context vector and a target vector, plus a bias.
The vocabulary of the model grows with the corpus; words outside it form one class, inside which they are
shared out by their counts.

Training is noise-contrastive estimation in numpy, in two steps. First the most frequent words, the landmarks,
are trained against each other. Then, with the vectors of the landmarks held fixed, every word of the vocabulary
is fitted by itself, from how often it stands before and after each of them; Spark counts these neighbours over
the whole corpus and spreads the fits over tasks. Since landmarks are few, data and noise enter by their
expectation instead of by samples. Probabilities are normalised over the whole vocabulary.

Word counts stay in Spark: only the most frequent are held by tasks, and the rest are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts
from ridecast.session import new_work_dir
from ridecast.sources.files import written

#: Frequent words, and one class of all others, whose neighbourhood every word is fitted to.
LANDMARKS = 1000
#: Words of the vocabulary for the cube root of the number of tokens: 7,500 for 3 million tokens, 84,000 for
#: 5 billion and 1.3 million for 16 trillion. Tasks hold 250 bytes or so for each.
VOCABULARY_GROWTH = 50
#: Most frequent words whose counts every task holds; those of all others are joined.
HELD_WORDS = 100_000
#: Distinct words, or neighbours, that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
COUNTED_PAIRS = 2_000_000
#: Words fitted by one task.
FITTED_WORDS = 1000

WIDTH = 24
STEPS = 100
NOISE = 10
#: Pulls the vectors towards zero, that is, the model towards single counts, the more the less text there is.
DECAY = 20
FIT_STEPS = 30
FIT_DECAY = 10

#: The token after the last word of a text; no word is empty.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n``: how often every token occurs in the one column of ``texts``. Tasks add up what they
    read first, so a frequent word costs a row for each task."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in parts(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(tokens(text))
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def neighbours(texts: DataFrame, places: dict[bytes, int], landmarks: int) -> DataFrame:
    """``side, word, landmark, n``: how often each word follows each landmark (side 0) and comes before it
    (side 1). Words are numbered by ``places``, all others share the next number; the last landmark takes all
    words from its number on. The word before the first one is the end."""
    size = len(places) + 1

    def table(codes: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate([np.empty(0, np.int64), *codes]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(seen), pa.array(n)], ["code", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: list[np.ndarray] = []
        waiting = 0
        for batch in parts(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                words = tokens(text)
                after = np.fromiter(map(places.get, words, repeat(size - 1)), np.int64, len(words))
                before = np.roll(after, 1)
                codes.append(after * landmarks + np.minimum(before, landmarks - 1))
                codes.append((size + before) * landmarks + np.minimum(after, landmarks - 1))
                waiting += 2 * len(words)
                if waiting >= COUNTED_PAIRS:
                    yield table(codes)
                    codes, waiting = [], 0
        yield table(codes)

    row = F.expr(f"code div {landmarks}")
    return (
        texts.mapInArrow(count, "code long, n long")
        .groupBy("code")
        .agg(F.sum("n").alias("n"))
        .select(
            (row >= size).cast("int").alias("side"),
            (row % size).cast("int").alias("word"),
            (F.col("code") % landmarks).cast("int").alias("landmark"),
            "n",
        )
    )


def train(pairs: np.ndarray, width: int = WIDTH, steps: int = STEPS, noise: int = NOISE, rate: float = 0.05) -> list[np.ndarray]:
    """Fit the log-bilinear model to counts of (context, target): context vectors, target vectors and biases."""
    size, total = len(pairs), max(pairs.sum(), 1)
    rng = np.random.default_rng(3)
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + size)
    weights = [rng.normal(0, 0.1, (size, width)), rng.normal(0, 0.1, (size, width)), np.log(share)]
    data = pairs / total
    against = noise * np.outer(data.sum(axis=1), share)  # noise pairs for each pair of data
    decay = DECAY / total

    def rises(context: np.ndarray, target: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, ...]:
        slope = _slope(data, against, context @ target.T + bias - np.log(noise * share))
        return slope @ target - decay * context, slope.T @ context - decay * target, slope.sum(axis=0)

    return _climb(weights, rises, steps, rate)


def fit_words(data: np.ndarray, against: np.ndarray, fixed: np.ndarray, offset: np.ndarray, bias: np.ndarray) -> list[np.ndarray]:
    """A vector and a bias for each row of ``data``, the counts of a word's neighbours, given their ``fixed``
    vectors. ``against`` holds the expected noise, ``offset`` what the log-odds have besides vectors and bias."""
    total = data.sum(axis=1, keepdims=True) + 1

    def rises(vectors: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, ...]:
        slope = _slope(data, against, vectors @ fixed.T + bias[:, None] + offset) / total
        return slope @ fixed - FIT_DECAY / total * vectors, slope.sum(axis=1)

    return _climb([np.zeros((len(data), fixed.shape[1]), np.float32), bias.copy()], rises, FIT_STEPS, 0.2)


def _slope(data: np.ndarray, against: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The slope of the contrastive log-likelihood by the log-odds of data against noise."""
    return data - (data + against) * (0.5 + 0.5 * np.tanh(0.5 * odds))


def _climb(weights: list[np.ndarray], rises: Callable, steps: int, rate: float) -> list[np.ndarray]:
    """Adam: steps of even size along the mean slope."""
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        for w, (mean, square), up in zip(weights, moments, rises(*weights)):
            mean += 0.1 * (up - mean)
            square += 0.01 * (up**2 - square)
            w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-12)
    return weights


def _log_totals(vectors: np.ndarray, targets: np.ndarray, bias: np.ndarray, block: int = 4096) -> np.ndarray:
    """For each context vector, the logarithm of the sum over all targets of their exponentiated scores."""
    total = np.full(len(vectors), -np.inf)
    for i in range(0, len(targets), block):
        scores = vectors @ targets[i : i + block].T + bias[i : i + block]
        most = scores.max(axis=1)
        total = np.logaddexp(total, most + np.log(np.exp(scores - most[:, None]).sum(axis=1)))
    return total


def _fitted(near: DataFrame, side: int, landmarks: int, size: int, fit_block: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit all words of one side in Spark: their numbers, vectors, and one more figure for each."""

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, 256):
            lists = batch.column(1)
            found = lists.flatten()
            rows = np.repeat(np.arange(len(batch)), np.asarray(lists.value_lengths()))
            data = np.zeros((len(batch), landmarks), np.float32)
            data[rows, found.field("landmark").to_numpy()] = found.field("n").to_numpy()
            words = batch.column(0).to_numpy()
            vectors, figure = fit_block(words, data)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(vectors.astype(np.float32)), pa.list_(pa.float32())), pa.array(figure.astype(np.float64))],
                ["word", "vector", "figure"],
            )

    rows = near.where(F.col("side") == side).repartition(1 + size // FITTED_WORDS, "word")
    rows = rows.groupBy("word").agg(F.collect_list(F.struct("landmark", "n")).alias("near"))
    out = rows.mapInArrow(fit_all, "word int, vector array<float>, figure double").toArrow()
    vectors = out["vector"].combine_chunks().flatten().to_numpy().reshape(-1, WIDTH)
    return out["word"].to_numpy(), vectors, out["figure"].to_numpy()


def fit_vocabulary(texts: DataFrame, places: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Context and target vectors of all words in ``places`` and, last, of the class of all others. The product
    of two is the log10 probability of the target after the context; biases and totals are part of them."""
    spark = texts.sparkSession
    size = len(places) + 1
    landmarks = min(LANDMARKS, size)
    near = written(spark, neighbours(texts, places, landmarks), new_work_dir(spark, "language-model"))
    first = near.where("side = 0").groupBy("landmark", F.least("word", F.lit(landmarks - 1)).alias("target"))
    first = first.agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros((landmarks, landmarks))
    pairs[first["landmark"], first["target"]] = first["n"]
    context, target, bias = (w.astype(np.float32) for w in train(pairs))

    counted = near.where("side = 0").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    share = np.ones(size)
    share[counted["word"]] += counted["n"]
    share = (share / share.sum()).astype(np.float32)
    before = pairs.sum(axis=1).astype(np.float32)

    def fit_target(words: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
        noise = NOISE * share[words, None]
        return fit_words(data, noise * before, context, -np.log(noise), np.log(share[words]))

    targets, biases = np.zeros((size, WIDTH), np.float32), np.log(share)
    words, vectors, figures = _fitted(near, 0, landmarks, size, fit_target)
    targets[words], biases[words] = vectors, figures

    noise = (NOISE * (pairs.sum(axis=0) + 1) / (pairs.sum() + landmarks)).astype(np.float32)
    shared = spark.sparkContext.broadcast((targets, biases))

    def fit_context(words: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        against = data.sum(axis=1, keepdims=True) * noise
        vectors, _ = fit_words(data, against, target, bias - np.log(noise), np.zeros(len(words), np.float32))
        return vectors, _log_totals(vectors, *shared.value)

    contexts, totals = np.zeros((size, WIDTH), np.float32), np.repeat(_log_totals(np.zeros((1, WIDTH)), targets, biases), size)
    words, vectors, figures = _fitted(near, 1, landmarks, size, fit_context)
    contexts[words], totals[words] = vectors, figures
    ones = np.ones(size)
    contexts = np.column_stack([contexts, ones, -totals]) / np.log(10)
    return contexts.astype(np.float32), np.column_stack([targets, biases, ones]).astype(np.float32)


@dataclass
class Model:
    """What scoring needs: all word counts (a table), the most frequent of them, and the vectors of the
    vocabulary, which are those of the first held words and of the class of all others."""

    counts: DataFrame
    held: dict[bytes, int]
    n_tokens: int
    n_words: int
    contexts: np.ndarray
    targets: np.ndarray


def fit(texts: DataFrame) -> Model:
    """Count the words of all texts and train the model on all their neighbours."""
    spark = texts.sparkSession
    counts = written(spark, word_counts(texts), new_work_dir(spark, "language-model"))
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = 1 + int(VOCABULARY_GROWTH * n_tokens ** (1 / 3))
    top = counts.orderBy(F.desc("n"), "word").limit(max(HELD_WORDS, vocabulary)).toArrow()
    held = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    held = {END: held.pop(END, n_tokens and counts.where(F.octet_length("word") == 0).first()["n"]), **held}
    places = {word: i for i, word in zip(range(vocabulary), held)}
    return Model(counts, held, n_tokens, n_words, *fit_vocabulary(texts, places))


def _text_score(contexts: np.ndarray, targets: np.ndarray, kinds: np.ndarray, block: int = 50_000) -> float:
    """The log10 probability of a text given as numbers of its words; long texts go in blocks."""
    before = np.roll(kinds, 1)
    blocks = (slice(i, i + block) for i in range(0, len(kinds), block))
    return sum(np.einsum("ij,ij->i", contexts[before[b]], targets[kinds[b]]).sum(dtype=np.float64) for b in blocks)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score whole texts (``doc_id``, ``text``): ``doc_id, n_tokens, n_known, base_score, score``.

    ``n_known`` counts tokens seen in training. ``base_score`` is the log10 probability of the text by
    single counts with one added to each, ``score`` that by the model. A null text is like an empty one: its
    end is its one token. Rows repeat as in ``docs``, whose other columns are not read; an empty table gives
    no rows, and a model fitted on nothing gives finite scores."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((list(model.held), list(model.held.values()), model.contexts, model.targets))
    n_tokens, n_words = model.n_tokens, model.n_words
    classed = list(model.held.values())[: len(model.targets) - 1]
    base_total = np.log10(n_tokens + n_words + 1)
    rare_total = np.log10(n_tokens - sum(classed) + n_words - sum(n > 0 for n in classed) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, contexts, targets = shared.value
        places = dict(zip(words, range(len(words))))
        logs = np.log10(np.array([*counts, 0.0]) + 1)  # the last is that of words not held: added later
        known = np.append(np.array(counts) > 0, False)
        rare = len(targets) - 1
        row = TaskContext.get().partitionId() << 33
        for batch in parts(batches):
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = tokens(text)
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                kind = np.where((at < 0) | (at >= rare), rare, at)
                others = Counter(found[i] for i in np.flatnonzero(at < 0))
                base = logs[at].sum()
                model_score = _text_score(contexts, targets, kind) + logs[at][kind == rare].sum()
                model_score -= rare_total * np.count_nonzero(kind == rare)
                rows.append(
                    (row, len(at), int(known[at].sum()), base - base_total * len(at), model_score, list(others), list(others.values()))
                )
                row += 1
            kinds = [pa.int64()] * 3 + [pa.float64()] * 2 + [pa.list_(pa.binary()), pa.list_(pa.int64())]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "words", "times"],
            )

    schema = "doc_id long, row long, n_tokens long, n_known long, base_score double, score double, words array<binary>, times array<long>"
    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)
    rows = written(spark, rows, new_work_dir(spark, "language-model"))
    others = rows.select("row", F.explode(F.arrays_zip("words", "times")).alias("other"))
    others = others.select("row", F.col("other.words").alias("word"), F.col("other.times").alias("times"))
    added = (
        others.join(model.counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return rows.join(added, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def in_training(doc_id: Column) -> Column:
    """Six of seven documents, by their ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of six sevenths of them; the rest is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs.where(in_training(F.col("doc_id"))).select("text"))
    return score(docs, model).select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
