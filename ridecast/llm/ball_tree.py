"""Exact ranked search in ball trees of sparse document vectors.

A document's score for a query adds up, over the query's terms, whole numbers that the document has for them:
an inner product. Tasks gather documents in blocks and halve each block again and again, into a tree. Every node
knows the centroid of its documents, their farthest distance from it, and how far they reach beyond it along each
term. No document below it can score more than the centroid does plus the lesser of two margins: the query's length
times the radius, or what the query gives the reach. A query opens the nodes with the highest bounds first, scores
documents at the leaves, and stops when no bound comes up to its worst result so far. Results of earlier blocks carry
over to later ones of the same task.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridecast.llm.batches import parts
from ridecast.session import new_work_dir
from ridecast.sources.files import written

#: Documents in one tree, and the most in a leaf.
BLOCK = 4096
LEAF = 64
#: Bytes of query text, more or less, that are searched for in one pass over the documents.
PASS_BYTES = 1 << 19

#: Letters, digits and everything beyond ASCII make terms, with A-Z as a-z; all other bytes part them.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLDED).split()


class Vectors:
    """Documents as sparse rows of whole numbers."""

    def __init__(self, docs: np.ndarray, starts: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.docs, self.starts, self.columns, self.values = docs, starts, columns, values

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.starts)[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(self.docs[rows], starts, self.columns[at], self.values[at])

    def dots(self, weights: np.ndarray) -> np.ndarray:
        """Inner product of every row with dense weights, in their type."""
        sums = np.zeros(len(self.columns) + 1, weights.dtype)
        np.cumsum(weights[self.columns] * self.values, out=sums[1:])
        return np.diff(sums[self.starts])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        inside = slice(self.starts[row], self.starts[row + 1])
        out[self.columns[inside]] = self.values[inside]
        return out


class Tree:
    """A ball tree over one block. Node 1 is the root; node i has the children 2i and 2i + 1."""

    def __init__(self, block: Vectors, width: int):
        used, columns = np.unique(block.columns, return_inverse=True)
        self.column_of = np.full(width, -1)
        self.column_of[used] = np.arange(len(used))
        levels = max(0, math.ceil(math.log2(len(block.docs) / LEAF)))
        self.centroids, self.reach = np.zeros((2, len(used), 2 << levels))
        self.radius = np.zeros(2 << levels)
        self.leaves: dict[int, Vectors] = {}
        self.grow(1, Vectors(block.docs, block.starts, columns, block.values), levels)

    def grow(self, node: int, rows: Vectors, levels: int) -> None:
        width = len(self.centroids)
        centroid = np.floor(np.bincount(rows.columns, rows.values, width) / len(rows.docs))
        highest = np.zeros(width)
        np.maximum.at(highest, rows.columns, rows.values)
        squares = np.diff(np.concatenate([[0.0], np.cumsum(rows.values.astype(float) ** 2)])[rows.starts])
        own = centroid @ centroid
        distances = squares - 2 * rows.dots(centroid) + own
        # What rounding may have taken from a distance is far below a billionth of the largest numbers in it.
        self.radius[node] = math.sqrt(max(0.0, distances.max()) + 1e-9 * (rows.values.astype(float) @ rows.values + own))
        self.centroids[:, node], self.reach[:, node] = centroid, highest - centroid
        if not levels:
            self.leaves[node] = rows
            return
        far = rows.dense(int(distances.argmax()), width)
        farther = int((squares - 2 * rows.dots(far)).argmax())
        order = np.argsort(rows.dots(far - rows.dense(farther, width)), kind="stable")
        for child, half in enumerate(np.array_split(order, 2), 2 * node):
            self.grow(child, rows.take(half), levels - 1)

    def search(self, columns: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Brings ``best``, a heap of ``(score, -document)`` with ``k`` entries at most, up to date with this
        block; returns how many documents were scored."""
        local = self.column_of[columns]
        weights, local = weights[local >= 0], local[local >= 0]
        if not len(local):
            return 0
        margin = np.minimum(np.linalg.norm(weights) * self.radius, weights @ self.reach[local])
        bounds = ((weights @ self.centroids[local] + margin) * (1 + 1e-9)).tolist()
        dense = np.zeros(len(self.centroids), np.int64)
        dense[local] = weights
        scored, open_nodes = 0, [(-bounds[1], 1)]
        while open_nodes:
            bound, node = heapq.heappop(open_nodes)
            if -bound < (best[0][0] if len(best) == k else 1):
                break
            if node not in self.leaves:
                for child in (2 * node, 2 * node + 1):
                    heapq.heappush(open_nodes, (-bounds[child], child))
                continue
            rows = self.leaves[node]
            scores = rows.dots(dense)
            scored += len(scores)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(rows.docs[i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)
        return scored


VECTORS = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """The number of terms in every document that has any, and how often those of ``vocabulary`` occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = terms(text)
                if words:
                    known = Counter(map(vocabulary.get, words))
                    known.pop(None, None)
                    rows.append((doc, len(words), list(known), list(known.values())))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, VECTORS)], schema=VECTORS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n long, terms array<int>, counts array<int>"
    )


def _blocks(batches: Iterator[pa.RecordBatch], n_docs: int, n_terms: int, weights: np.ndarray) -> Iterator[Vectors]:
    """Blocks of documents with what each of their terms adds to a score."""

    def vectors(table: pa.Table) -> Vectors:
        n = table["n"].to_numpy()
        sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
        columns = table["terms"].combine_chunks().flatten().to_numpy()
        counts = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = np.repeat(25 + 75 * n * n_docs // n_terms, sizes)
        values = weights[columns] * (1_000_000_000 * counts // (1000 * counts + 8 * m))
        return Vectors(table["doc_id"].to_numpy(), np.concatenate([[0], np.cumsum(sizes)]), columns, values)

    waiting, rows = [], 0
    for batch in batches:
        for part in parts(iter([batch]), BLOCK):
            waiting.append(part)
            rows += len(part)
            if rows >= BLOCK:
                yield vectors(pa.Table.from_batches(waiting))
                waiting, rows = [], 0
    if rows:
        yield vectors(pa.Table.from_batches(waiting))


RESULTS = pa.schema([("query", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def _search_pass(docs: DataFrame, items: list[tuple[int, str]], k: int, base: str) -> DataFrame:
    """The best ``k`` documents of each item; one scan of the texts and one of their vectors."""
    spark = docs.sparkSession
    queries = [Counter(terms(text)) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
    vectors = written(spark, term_vectors(docs, vocabulary), base)
    n_docs, n_terms = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    wanted = [
        (i, item, np.array([vocabulary[t] for t in q]), np.array(list(q.values()))) for i, ((item, _), q) in enumerate(zip(items, queries)) if q
    ]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        for block in _blocks(batches, n_docs, n_terms, weights):
            tree = Tree(block, len(weights))
            for (_, _, columns, counts), found in zip(wanted, best):
                tree.search(columns, counts, found, k)
        rows = [(i, item, -doc, score) for (i, item, _, _), found in zip(wanted, best) for score, doc in found]
        columns = zip(*rows) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, RESULTS)], schema=RESULTS)

    found = vectors.where("doc_id is not null").mapInArrow(search, "query int, item_id long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) with the highest scores above 0 for each item (``item_id``,
    ``text``), best first and equal scores by ``doc_id``: ``item_id, rank, doc_id, score``.

    A term adds its weight, which falls with the number of documents that hold it, times a value that grows with its
    count in the document, levels off, and is less in long documents. An item without terms, or whose terms no document
    has, gives no rows. Repeated items are answered once; different texts under one ``item_id`` are ranked by themselves.
    Repeated documents take a rank each. A document without ``doc_id`` counts in the statistics but is no result. Other
    columns are not read; empty tables give no rows.

    Items are dealt into passes of about ``PASS_BYTES`` bytes, so that a task never holds more of them."""
    base = new_work_dir(docs.sparkSession, "ranked_search")
    items = items.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = None
    for i in range(passes):
        dealt = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        results = _search_pass(docs, [tuple(r) for r in dealt.collect()], k, f"{base}/{i}")
        found = results if found is None else found.unionByName(results)
    return found


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return search(*(spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark")))
