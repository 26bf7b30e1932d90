"""The text operators on small tables made up for these tests, odd rows included."""

import base64
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from ridecast.llm import (
    byte_pair,
    language,
    language_model,
    licenses,
    packing,
    passage_dedup,
    simhash,
    syncmers,
    url_lists,
)
from ridecast.llm.graphs import components

SCHEMA = "doc_id long, text string, lang string, n_chars long, label int, start string, fingerprint string"


def prose(seed: int, words: int, syllables: str = "ra to mi ne su lo ka vi de po") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(syllables.split(), rng.integers(1, 4))) for _ in range(words))


def table(spark, texts, langs=None):
    """Documents numbered from 0, with columns whose names the operators also use."""
    rows = [(i, t, (langs or {}).get(i), None if t is None else len(t), 1, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", "   \n", "a", "²", "é😀 <|endoftext|>", "x" * 5000, " \t ".join("abc" * 300), prose(1, 30_000)]


@pytest.fixture(scope="module")
def odd(spark):
    docs = table(spark, ODD + ODD[:2])
    repeated = docs.where("doc_id in (3, 8)")
    return docs.union(repeated).union(spark.createDataFrame([(None, "no id", None, None, None, None, None)], SCHEMA)).cache()


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_packing_holds_every_id_once(odd, tokenizer_json):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(odd.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_json).collect()
    docs, sequences = defaultdict(dict), defaultdict(dict)
    for r in rows:
        docs[r.doc_id][r.start] = np.frombuffer(r.tokens, "<u4").tolist()
        sequences[r.sequence_id, r.context][r.offset] = r.length
    for i, text in enumerate(ODD):
        got = [t for _, piece in sorted(docs[i].items()) for t in piece]
        assert got == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces.items()):
            assert offset == at
            at += length
    short = [s for (s, context), pieces in sequences.items() if sum(pieces.values()) != context]
    assert len(short) <= odd.rdd.getNumPartitions() + 8


def test_byte_pairs_equal_the_reference_library_and_round_trip():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        lines = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines.splitlines())}
    expected = tiktoken.Encoding("own", pat_str=byte_pair.SPLIT, mergeable_ranks=ranks, special_tokens={})
    pairs = byte_pair.BytePairs(byte_pair.read_ranks(lines))
    rng = np.random.default_rng(5)
    letters = np.array([*"  \n\t\r\x1c 'sthe reaé²Ⅷ=-1", "😀", "日本", "́"])
    random = ["".join(rng.choice(letters, rng.integers(0, 60))) for _ in range(3000)]
    for text in [t for t in ODD if t is not None] + random:
        ids = pairs.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text)
        assert pairs.decode(ids) == text.encode()


def test_byte_pairs_of_a_table(odd):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        rows = byte_pair.encode_documents(odd, f.read()).collect()
    assert len(rows) == odd.count()
    assert all(bytes(r.decoded).decode() == (ODD + ODD[:2])[r.doc_id] or not r.ids for r in rows if r.doc_id is not None)


def test_near_copies_equal_brute_force(spark, odd):
    texts = [prose(i, 40) for i in range(60)]
    texts += [t + " one more" for t in texts[:20]] + [prose(99, 3000)] * 3 + [prose(99, 3000) + f" {i}" for i in range(20)]
    texts += [None, "", " "]
    prints = [simhash.fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    rows = simhash.near_copies(table(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))
    kept = simhash.without_near_copies(table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    odd_kept = simhash.without_near_copies(odd).collect()
    assert Counter(r.doc_id for r in odd_kept).most_common(1)[0][1] == 1
    assert None in [r.doc_id for r in odd_kept]


def test_hot_halves_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "HOT_HALF", 20)
    rng = np.random.default_rng(2)
    prints = {(7 << 32) | int(x) for x in rng.integers(0, 1 << 32, 150)}
    prints |= {p ^ 1 << int(b) for p, b in zip(list(prints)[:60], rng.integers(0, 63, 60))}
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3)
    found = {r.node: r.root for r in components(links).collect()}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3:
                assert found.get(a, a) == found.get(b, b)


def test_components_of_a_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_passages_are_found_wherever_they_stand(spark):
    passage = prose(500, 60)
    texts = [prose(i, 100) for i in range(30)]
    for i in (3, 9, 27):
        words = texts[i].split()
        texts[i] = " ".join([*words[: 3 * i], passage, *words[3 * i :]])
    docs = table(spark, texts)
    assert {(r.doc_id, r.first_doc) for r in passage_dedup.repeated_passages(docs).collect()} == {(9, 3), (27, 3)}
    after = {r.doc_id: r for r in passage_dedup.without_repeats(docs).collect()}
    middle = " ".join(passage.split()[25:35])
    assert [i for i in after if middle in after[i].text] == [3]
    assert all(after[i].text == texts[i] for i in after if i not in (9, 27))
    assert set(after[9].text.split()) <= set(texts[9].split())
    assert after[9].n_chars == len(after[9].text)


def test_repeated_passages_are_cut_from_texts_without_spaces(spark):
    rng = np.random.default_rng(7)
    own, other, passage = ("".join(map(chr, rng.integers(0x4E00, 0x9FA5, 400))) for _ in range(3))  # made-up Chinese
    texts = [own + passage + own[::-1], other + passage + other[::-1], other[:200][::-1] + "\n" + passage]
    after = {r.doc_id: r.text for r in passage_dedup.without_repeats(table(spark, texts)).collect()}
    assert after[0] == texts[0]
    assert all(passage[150:250] in texts[i] and passage[150:250] not in after[i] for i in (1, 2))
    assert after[1].startswith(other) and after[1].endswith(other[::-1])


def test_odd_rows_keep_their_passages(odd):
    assert passage_dedup.repeated_passages(odd).count() == 0
    assert sorted(map(str, passage_dedup.without_repeats(odd).collect())) == sorted(map(str, odd.collect()))


def test_languages_are_told_apart_on_held_out_texts(spark, odd):
    kinds = {"xa": "ra to mi ne su lo", "xb": "ek ul ost ird am gru", "xc": "ça éo üli ñu øra šte"}
    texts, langs = [], {}
    for k, (lang, syllables) in enumerate(kinds.items()):
        for i in range(40):
            langs[len(texts)] = lang
            texts.append(prose(1000 * k + i, 60, syllables))
    docs = table(spark, texts, langs)
    samples = language.language_samples(docs.where("doc_id % 4 > 0"))
    rows = language.identify(docs.where("doc_id % 4 = 0"), samples).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0 < r.score <= 1 and not r.rejected for r in rows)
    assert language.in_known_languages(docs).count() == len(texts)
    found = {r.doc_id: r for r in language.identify(odd, samples).collect()}
    assert [found[i].lang_pred == "und" and found[i].rejected for i in range(5)] == [True, True, True, False, True]
    assert {r.lang_pred for r in language.identify(odd, {}).collect()} == {"und"}


def test_licences_equal_plain_scans(spark, odd):
    texts = [
        "Released under the MIT License.", "mit-license, MIT  LICENSE and the Apache License", "permit license",
        "Licensed under CC BY-NC 4.0.\nmore", "This work is licensed under the GNU General Public License, version 3.",
        "mit\nlicense", "é mit license", prose(4, 50), "Released under\n * the terms of the MIT\n * License",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [k for k in range(len(words)) for p in licenses.PHRASES if words[k : k + len(p.split())] == p.split()]
        got = rows[i]
        assert (got.n_words, got.n_base) == (len(words), len(places))
        assert (got.first_word, got.last_word) == (min(places, default=None), max(places, default=None))
        inside = {
            label for label, t in licenses.TEMPLATES.items()
            if any(
                len(set(t.split()).intersection(words[k : k + int(np.ceil(licenses.ROOM * len(t.split())))]))
                >= licenses.CONTAINMENT * len(set(t.split()))
                for k in range(len(words))
            )
        }
        assert set(filter(None, got.labels.split(","))) == inside | set(filter(None, got.base_labels.split(",")))
    assert licenses.scan_licenses(odd).where("n_base > 0 or score > 0").count() == 0


def test_licence_texts_are_found_in_wrapped_lines_and_not_in_scattered_words(spark):
    mit = (
        "# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files (the \"Software\"), to deal\n"
        "# in the Software without restriction, including without limitation the rights\n"
    )
    bsd = (
        " * Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions\n * are met:\n"
    )
    scattered = " ".join(f"{word} {prose(i, 40)}" for i, word in enumerate(licenses.TEMPLATES["mit-notice"].split()))
    texts = [prose(1, 90) + "\n" + mit + prose(2, 90), bsd, scattered]
    rows = {r.doc_id: r for r in licenses.scan_licenses(table(spark, texts), phrases={}).collect()}
    assert [rows[i].labels for i in range(3)] == ["mit-text", "bsd-text", ""]


def test_model_probabilities_add_up_and_beat_single_counts(spark, odd):
    texts = [" ".join(["ab cd ef gh"] * 20), " ".join(["gh ij kl ab"] * 20)] * 30
    docs = table(spark, texts)
    model = language_model.fit(docs.select("text"))
    assert np.allclose((10 ** (model.contexts @ model.targets.T)).sum(axis=1), 1, atol=1e-4)
    counts = Counter(w for t in texts for w in [*t.split(), ""])
    rows = language_model.score(docs, model).collect()
    for r in rows:
        words = [*texts[r.doc_id].split(), ""]
        base = sum(np.log10((counts[w] + 1) / (model.n_tokens + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known) == (len(words), len(words))
        assert r.base_score == pytest.approx(base)
        assert r.base_score < r.score < 0
    assert language_model.score(odd, model).where("score is null or isnan(score)").count() == 0
    nothing = language_model.fit(docs.limit(0).select("text"))
    assert language_model.score(odd, nothing).where("score is null or isnan(score)").count() == 0


def test_words_beyond_those_held_are_joined(spark, monkeypatch):
    docs = table(spark, [prose(i, 200) for i in range(20)])
    whole = {r.doc_id: r.base_score for r in language_model.score(docs, language_model.fit(docs.select("text"))).collect()}
    monkeypatch.setattr(language_model, "HELD_WORDS", 50)
    monkeypatch.setattr(language_model, "VOCABULARY_GROWTH", 1)
    monkeypatch.setattr(language_model, "LANDMARKS", 8)
    model = language_model.fit(docs.select("text"))
    assert len(model.targets) == 2 + int(model.n_tokens ** (1 / 3))
    assert np.allclose((10 ** (model.contexts @ model.targets.T)).sum(axis=1), 1, atol=1e-4)
    few = {r.doc_id: r.base_score for r in language_model.score(docs, model).collect()}
    assert few == pytest.approx(whole)


def test_neighbours_equal_a_plain_count(odd):
    places = {word: i for i, word in enumerate([b"", b"a", b"b", b"c"])}
    found = {tuple(r[:3]): r.n for r in language_model.neighbours(odd.select("text"), places, 3).collect()}
    plain = Counter()
    for (text,) in odd.select("text").collect():
        words = [places.get(w, 4) for w in language_model.tokens(text and text.encode())]
        for before, after in zip([words[-1], *words], words):
            plain.update([(0, after, min(before, 2)), (1, before, min(after, 2))])
    assert found == plain


def test_fingerprints_follow_the_text(spark, odd):
    text = prose(1, 400)
    half = text[:1000] + prose(2, 400)[:1000]
    docs = table(spark, [text, text, half, prose(3, 400), "a b", None, ""])
    from pyspark.sql import functions as F

    rows = {r.doc_id: r.sketch for r in syncmers.fingerprint_documents(docs).collect()}
    assert rows[0] == rows[1] and rows[5] == rows[6] and all(rows.values())
    pairs = spark.createDataFrame([(rows[0], rows[i]) for i in (1, 2, 3)], "a array<long>, b array<long>")
    same, part, other = [r[0] for r in pairs.select(syncmers.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and 0.3 < part < 0.7 and other < 0.1
    assert syncmers.fingerprint_documents(odd).where("size(sketch) = 0").count() == 0


def test_fingerprints_follow_texts_without_spaces(spark):
    rng = np.random.default_rng(8)
    text, other = ("".join(map(chr, rng.integers(0x4E00, 0x9FA5, 600))) for _ in range(2))  # made-up Chinese
    lines, more = prose(1, 400).replace(" ", "\n"), prose(2, 400).replace(" ", "\t")
    texts = [text, text[:300] + other[:300], other, lines, lines[:1000] + more[:1000], more, lines.replace("\n", " \u3000")]
    rows = {r.doc_id: r.sketch for r in syncmers.fingerprint_documents(table(spark, texts)).collect()}
    pairs = spark.createDataFrame([(rows[a], rows[b]) for a, b in [(0, 1), (3, 4), (0, 2), (3, 5)]], "a array<long>, b array<long>")
    found = [r[0] for r in pairs.select(syncmers.likeness(pairs.a, pairs.b)).collect()]
    assert all(0.2 < share < 0.7 for share in found[:2]) and max(found[2:]) < 0.1
    assert rows[3] == rows[6]


def test_fingerprints_find_a_short_text_in_a_long_one_and_heed_order(spark):
    short, long = prose(1, 300), prose(2, 20_000)
    words = prose(3, 600).split()
    mixed = [" ".join(words[i : i + 12]) for i in range(0, 600, 12)]
    texts = [short, f"{long[:50_000]} {short} {long[50_000:]}", long, " ".join(mixed), " ".join(mixed[::-1])]
    rows = {r.doc_id: r.sketch for r in syncmers.fingerprint_documents(table(spark, texts)).collect()}
    pairs = spark.createDataFrame([(rows[a], rows[b]) for a, b in [(0, 1), (0, 2), (3, 3), (3, 4)]], "a array<long>, b array<long>")
    inside, outside, same, turned = [r[0] for r in pairs.select(syncmers.contained(pairs.a, pairs.b)).collect()]
    assert inside > 0.8 and outside < 0.2
    assert same == 1 and turned < 0.5


def test_lists_hold_as_of_the_fetch_date(spark):
    changes = [
        ("spam", "bad.example", "2024-01-10", True), ("spam", "bad.example", "2024-01-10", True),
        ("spam", "bad.example", "2024-03-01", False), ("ads", "www.bad.example", "2024-02-01", True), (None, "x", "2024-01-01", True),
    ]
    urls = [
        ("https://www.BAD.example:80/a", "2024-01-09", []), ("https://www.bad.example/a", "2024-01-10", ["spam"]),
        ("http://bad.example./", "2024-02-29", ["spam"]), ("http://u@www.bad.example?q", "2024-02-29", ["ads", "spam"]),
        ("https://www.bad.example", "2024-03-01", ["ads"]), ("https://notbad.example/", "2024-02-01", []), (None, "2024-02-01", []),
        ("nonsense", "2024-02-01", []), ("https://bad.example/", None, []), ("http://bad.example./", "2024-02-29", ["spam"]),
    ]
    captures = spark.createDataFrame(urls, "url string, day string, expected array<string>").selectExpr(
        "url", "cast(day as date) fetched_on", "expected", "'x' as domain", "'y' as category"
    )
    listed = spark.createDataFrame(changes, "category string, domain string, changed_on string, listed boolean").selectExpr(
        "category", "domain", "cast(changed_on as date) changed_on", "listed"
    )
    rows = url_lists.match_lists(captures, listed).collect()
    assert len(rows) == len(urls)
    assert all(r.categories == r.expected for r in rows)
    assert url_lists.match_lists(captures.limit(0), listed).count() == 0
    assert url_lists.match_lists(captures, listed.limit(0)).where("size(categories) > 0").count() == 0
