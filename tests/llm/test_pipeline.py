"""The whole pipeline on a small made-up corpus, and operators on tables whose columns have their own names."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ridecast.llm import passage_dedup, simhash, url_lists
from ridecast.llm.byte_level import byte_level


def prose(seed: int, words: int, syllables: str = "ra to mi ne su lo ka vi de po") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(syllables.split(), rng.integers(1, 4))) for _ in range(words))


def test_pipeline_drops_copies_and_repeats_and_packs_the_rest(spark, tmp_path):
    other = "бу ги же зо ля ме ню ро ти фу"
    shared = prose(500, 80)
    texts = [prose(i, 120) for i in range(30)] + [prose(100 + i, 120, other) for i in range(30)]
    texts += [texts[3], f"{texts[4]} {shared}", f"{texts[5][::-1]} {shared}", "1234 5678", None]
    rows = [(i, t, "a" if i < 30 else "b" if i < 60 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    pieces = defaultdict(int)
    for r in packed:
        pieces[r.doc_id] += r.length
    totals = {r.doc_id: r.doc_tokens for r in packed}
    assert pieces == totals  # every token of a kept document is packed once
    assert set(range(60)) - {3} <= set(totals) and 60 not in totals and not {63, 64} & set(totals)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        own = len(byte_level(f.read()).ids(texts[5][::-1]))
    assert abs(totals[62] - own) < 20  # the passage stays in the first document that has it


def test_columns_may_have_the_names_that_operators_use_inside(spark):
    text = prose(1, 90)
    names = ["cut_id", "cut_starts", "cut_sizes", "cut_text", "row", "copied_id", "stays", "first", "times", "listed_host", "listed_day"]
    docs = spark.createDataFrame([(1, text), (2, f"{prose(2, 90)} {text}"), (3, text)], "doc_id long, text string")
    docs = docs.withColumns({name: F.lit(name) for name in names})
    cut = passage_dedup.without_repeats(docs)
    kept = simhash.without_near_copies(docs)
    assert cut.columns == kept.columns == docs.columns and cut.count() == 3 and cut.where("cut_id = 'cut_id' and row = 'row'").count() == 3
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]
    day = dt.date(2024, 5, 2)
    pages = docs.select("*", F.lit("http://a.example/x").alias("url"), F.lit(day).alias("fetched_on"))
    changes = spark.createDataFrame([("bad", "example", dt.date(2024, 5, 1), True)], "category string, domain string, changed_on date, listed boolean")
    found = url_lists.match_lists(pages, changes).select("listed_host", "categories").distinct().collect()
    assert [(r.listed_host, r.categories) for r in found] == [("listed_host", ["bad"])]
