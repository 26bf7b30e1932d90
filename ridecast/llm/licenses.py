"""Licence texts inside documents, by an exact set-similarity join with licence templates.

A text contains a template if enough of the template's distinct words stand close together: in a window of
words sized by the template's length, at any place and across line breaks. The words of all templates are
ordered by how many documents have them, rarest first. A text with such a window must have one of the first
words of the template's order (prefix filter), at least as many distinct words as the threshold asks for
(length filter), and enough words left from the first common word on (positional filter), so that windows are
compared in a few texts only, and none is missed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.batches import parts

#: Share of a template's distinct words that a window must have.
CONTAINMENT = 0.8
#: Words in a window for each word of the template: room for words put in between.
ROOM = 1.5

#: Opening sentences of common licences, lower-cased words only, by label.
TEMPLATES = {
    "mit-text": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction"
    ),
    "mit-notice": "released under the mit license",
    "apache-notice": "licensed under the apache license version 2 0",
    "gpl-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-text": (
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation"
    ),
    "bsd-text": (
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met"
    ),
    "cc-by-nc": "licensed under cc by nc 4 0",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

#: Phrases that name a licence, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # over lower-cased UTF-8: digits, letters, all beyond ASCII


def word_frequencies(docs: DataFrame, words: set[str]) -> dict[str, int]:
    """In how many rows of ``docs`` each of the given words occurs; counted by task, then added up."""
    wanted = {w.encode() for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in parts(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                found.update(wanted.intersection(WORD.findall(text.lower())) if text else ())
        yield pa.RecordBatch.from_arrays(
            [pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    return dict(counted.collect())  # at most one row for each word of the templates


class Templates:
    """Finds the templates that the words of a text contain."""

    def __init__(self, templates: dict[str, str], frequencies: dict[str, int], containment: float):
        texts = {label: set(text.encode().split()) for label, text in templates.items()}
        words = sorted(set().union(*texts.values()), key=lambda w: (frequencies.get(w.decode(), 0), w))
        self.order = {w: i for i, w in enumerate(words)}
        self.texts = {label: sorted(map(self.order.get, text)) for label, text in texts.items()}
        self.need = {label: math.ceil(containment * len(text) - 1e-9) for label, text in texts.items()}
        self.width = {label: math.ceil(ROOM * len(text.split())) for label, text in templates.items()}
        self.prefixes: dict[bytes, list] = {}
        for label, text in self.texts.items():
            for place, i in enumerate(text[: len(text) - self.need[label] + 1]):
                self.prefixes.setdefault(words[i], []).append((label, place))

    def inside(self, words: list[bytes]) -> dict[str, float]:
        """The highest containment, in any window, of every template that reaches the threshold."""
        hits = self.prefixes.keys() & words
        if not hits:
            return {}
        ranks = sorted({self.order[w] for w in words if w in self.order})
        size, found, tried = len(ranks), {}, set()
        for word in sorted(hits, key=self.order.get):
            for label, place in self.prefixes[word]:
                need, text = self.need[label], self.texts[label]
                if label in tried or size < need:
                    continue
                tried.add(label)  # this is the first common word: none before it can add to the overlap
                if min(len(text) - place, size - ranks.index(self.order[word])) >= need:
                    common = len(set(text).intersection(ranks))
                    if common >= need and (common := self._most_together(label, words)) >= need:
                        found[label] = common / len(text)
        return found

    def _most_together(self, label: str, words: list[bytes]) -> int:
        """The most distinct words of a template in one window. Each window is the one before, moved on."""
        wanted, width = set(self.texts[label]), self.width[label]
        near = [(at, self.order[w]) for at, w in enumerate(words) if self.order.get(w) in wanted]
        last: dict[int, int] = {}  # where each word was last seen, the longest ago first
        most = 0
        for at, rank in near:
            last.pop(rank, None)
            last[rank] = at
            while last[oldest := next(iter(last))] <= at - width:
                del last[oldest]
            most = max(most, len(last))
        return most


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after another, and the phrase's label."""
    found = []
    for phrase, label in phrases.items():
        parts = phrase.encode().split()
        at = -1
        for _ in range(words.count(parts[-1])):
            at = words.index(parts[-1], at + 1)
            start = at - len(parts) + 1
            if start >= 0 and words[start : at + 1] == parts:
                found.append((start, label))
    return found


def scan_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, containment: float = CONTAINMENT
) -> DataFrame:
    """Licences named or quoted in every whole text of ``docs`` (``doc_id``, ``text``).

    One row per row of ``docs``: ``n_words``; ``n_base``, all places where a phrase stands, with the
    word numbers of the first and last, ``first_word`` and ``last_word`` (else null); ``base_labels``,
    those of the phrases; ``labels``, those and the templates contained in a window; and ``score``, the
    highest containment, or 1 where a phrase stands. A null text is like an empty one. Other columns are
    not read; an empty table gives no rows."""
    words = {w for text in templates.values() for w in text.split()}
    frequencies = word_frequencies(docs, words)
    phrase_ends = {p.encode().split()[-1] for p in phrases}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = Templates(templates, frequencies, containment)
        for batch in parts(batches):
            rows = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                text = (text or b"").lower()
                every = WORD.findall(text)
                places = phrase_places(every, phrases) if phrase_ends.intersection(every) else []
                inside = find.inside(every)
                base = {label for _, label in places}
                starts = [start for start, _ in places]
                rows.append(
                    (
                        len(every), len(places), min(starts, default=None), max(starts, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | inside.keys())),
                        1.0 if places else max(inside.values(), default=0.0),
                    )
                )
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
