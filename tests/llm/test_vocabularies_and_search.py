"""Quality rules, token alignment and ranked search against plain versions, on small texts made up here."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ridecast.llm import alignment, ball_tree, byte_level, fertility

SCHEMA = "doc_id long, text string, lang string, n long, score double, row int, terms string, groups string"


def prose(seed: int, words: int, syllables: str = "ra to mi ne su lo ka vi de po") -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(syllables.split(), rng.integers(1, 4))) for _ in range(words))


ODD = [
    None, "", "  \n\t", "a", "a▁b", "é😀 <|endoftext|> </s> <0x41>", "x" * 5000, " " * 300 + "y", "　漢字とかな\x85カナ" * 9,
    "one line\nOne line\n\n\none line\n \none line", "a b c d e f g h " * 3, "a b c d e f g h i a b c d e f g h", prose(1, 30_000),
    "퟿\x00 nul", "Tab\tand\x0bmore\x1cseparators\xa0here",
]


def table(spark, texts):
    """Documents numbered from 0, with columns whose names the operators also use."""
    rows = [(i, t, "en" if i % 3 else None, 1, 0.5, 7, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, two of them repeated as whole rows, and a document without an id."""
    docs = table(spark, ODD)
    nameless = spark.createDataFrame([(None, "one line to mi", None, None, None, None, None, None)], SCHEMA)
    return docs.union(docs.where("doc_id in (9, 10)")).union(nameless).repartition(3).cache()


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


# --- Quality rules ------------------------------------------------------------------------------


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = defaultdict(list)
    for i in range(len(words) - 7):
        windows[tuple(words[i : i + 8])].append(i)
    repeated = {i + j for found in windows.values() if len(found) > 1 for i in found for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
    )


def test_counts_equal_a_plain_version(odd, vocabularies):
    rows = fertility.judged_documents(odd, vocabularies[1]).collect()
    assert len(rows) == len(ODD) + 3
    for r in rows:
        text = "one line to mi" if r.doc_id is None else ODD[r.doc_id]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)


def test_measures_equal_a_plain_version(vocabularies):
    known = fertility.Vocabulary(vocabularies[1])
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    for text in filter(None, ODD):
        tokens = pieces.encode(text, out_type=str)
        shares = [n / len(tokens) for n in Counter(tokens).values()]
        n_bytes = sum(bool(re.fullmatch("<0x[0-9A-F]{2}>", t)) for t in tokens)
        expected = (len(tokens), len(text) / len(tokens), n_bytes / len(tokens), -sum(s * math.log2(s) for s in shares))
        assert known.measure(text) == pytest.approx(expected)


def test_shouted_and_symbol_texts_are_rejected_beside_a_large_group_of_copies(spark, vocabularies):
    clean = [prose(i, 300 + i) for i in range(60)]
    junk = [prose(100, 300).upper().replace(" ", "!! "), " ".join(w + "$%&"[i % 3] * 3 for i, w in enumerate(prose(101, 300).split()))]
    docs = table(spark, clean + junk + [clean[0]] * 40).drop("lang")
    kept = {r.doc_id for r in fertility.judged_documents(docs, vocabularies[1]).where("kept").collect()}
    assert kept.isdisjoint({60, 61})
    assert len(kept & set(range(60))) >= 57 and kept >= set(range(62, 102))


def test_scripts():
    texts = ["plain words", "Ελληνικά και a", "漢字漢字 abc", "123 !", "", "Привет, мир"]
    assert [fertility.script(t) for t in texts] == ["LATIN", "GREEK", "CJK", None, None, "CYRILLIC"]


# --- Alignment ----------------------------------------------------------------------------------


def plain_alignment(text: str | None, vocabularies) -> tuple[list, list, list]:
    """Groups of ids by comparing all byte offsets, or nothing where the bytes differ."""
    if not text:
        return [], [], []
    tokenizer = Tokenizer.from_str(vocabularies[0])
    tokenizer.encode_special_tokens = True
    names = tokenizer.encode(" " + text, add_special_tokens=False)
    byte_of = byte_level.byte_of_characters()
    a = [(i, bytes(byte_of[c] for c in token)) for i, token in zip(names.ids, names.tokens)]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies[1])
    b = [
        (i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
        for i, p in zip(pieces.encode(text), pieces.encode(text, out_type=str))
    ]
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], [], []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
    groups, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        groups.append(tuple([i for i, _ in side[f:t]] for side, f, t in zip((a, b), at, to)))
        at = to
    return [i for i, _ in a], [i for i, _ in b], groups


def test_alignment_equals_a_plain_version(odd, vocabularies):
    texts = ODD[:12] + [prose(5, 400)] + ODD[13:]
    docs = table(odd.sparkSession, texts)
    plain = {i: plain_alignment(t, vocabularies) for i, t in enumerate(texts)}
    counts = Counter((a[-1], b[-1]) for _, _, groups in plain.values() for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = alignment.aligned_documents(docs.repartition(3), *vocabularies).collect()
    assert len(rows) == len(texts)
    for r in rows:
        a, b, groups = plain[r.doc_id]
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[r.doc_id]
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if a else "")
        assert r.count_sum == sum(counts[link] for link in links)
        assert r.n_best == sum(counts[link] == most[link[1]] for link in links)
    assert not plain[4][0] and plain[5][0]


def test_repeated_and_nameless_rows_are_aligned_one_by_one(odd, vocabularies):
    rows = alignment.aligned_documents(odd, *vocabularies).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(ODD)), 9, 10, None])
    assert len({tuple(r) for r in rows if r.doc_id == 9}) == 1


def test_pairs_are_counted_alike_when_joined_by_shuffle(odd, vocabularies, monkeypatch):
    usual = sorted(map(str, alignment.aligned_documents(odd, *vocabularies).collect()))
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(str, alignment.aligned_documents(odd, *vocabularies).collect())) == usual


def test_diagonals_hold_all_common_ends():
    rng = np.random.default_rng(3)
    for share in (0.05, 0.5, 0.95, 1):
        for _ in range(200):
            n = int(rng.integers(1, 80))
            common = rng.random(n) < share
            a, b = ([i for i in range(n) if common[i] or rng.random() < 0.3 or i == n - 1] for _ in range(2))
            found = [(a[i + k], b[j + k]) for i, j, length in zip(*alignment.diagonals(a, b)) for k in range(length)]
            assert found == [(end, end) for end in sorted(set(a) & set(b))]


def test_long_white_space_is_encoded(vocabularies):
    known = byte_level.ByteLevel(vocabularies[0])
    text = " " * (byte_level.LONG_TEXT * 10) + "x"
    assert b"".join(map(known.bytes.get, known.ids(text).tolist())) == text.encode()


# --- Ranked search ------------------------------------------------------------------------------


def plain_search(docs, items, k=10):
    def terms(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)

    counts = [(i, c) for i, c in ((i, Counter(terms(t))) for i, t in docs) if c]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in terms(text)
                if t in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def corpus():
    """Prose of different lengths, with copies, and texts that many documents share in part."""
    texts = [prose(i, 5 + 7 * (i % 40)) for i in range(300)]
    return ODD + texts + texts[:30] + [texts[5]] * 50 + [f"{t} {texts[7]}" for t in texts[:40]]


@pytest.fixture(scope="module")
def questions():
    return [(1, prose(7, 30)), (2, "Ra TO mi\tra,ra"), (3, None), (4, ""), (5, "no such terms here"), (6, "漢字とかな é"), (7, prose(5, 40)), (8, "one LINE")]


def test_search_equals_a_plain_version(spark, corpus, questions, monkeypatch):
    docs = table(spark, corpus).union(spark.createDataFrame([(None, "ra to mi", None, None, None, None, None, None)], SCHEMA))
    items = spark.createDataFrame(questions, "item_id long, text string")
    expected = plain_search([*enumerate(corpus), (None, "ra to mi")], questions)
    got = ball_tree.search(docs.repartition(3), items.union(items)).collect()
    assert sorted(map(tuple, got)) == expected and len(expected) > 30
    monkeypatch.setattr(ball_tree, "PASS_BYTES", 200)  # several passes, small trees
    monkeypatch.setattr(ball_tree, "BLOCK", 100)
    monkeypatch.setattr(ball_tree, "LEAF", 4)
    assert sorted(map(tuple, ball_tree.search(docs, items).collect())) == expected


def test_search_leaves_subtrees_out(corpus):
    rng = np.random.default_rng(1)
    topics = rng.integers(0, 400, (32, 6))  # documents of one topic share its terms
    columns = np.concatenate([rng.permutation(np.concatenate([topics[i % 32], 400 + rng.integers(0, 50, 2)])) for i in range(2048)])
    block = ball_tree.Vectors(np.arange(2048), np.arange(0, 8 * 2048 + 1, 8), columns, rng.integers(900, 1000, len(columns)))
    tree = ball_tree.Tree(block, 450)
    best: list = []
    scored = tree.search(topics[3], np.ones(6, np.int64), best, 10)
    dense = np.zeros(450, np.int64)
    np.add.at(dense, topics[3], 0)
    dense[topics[3]] = 1
    scores = block.dots(dense)
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:10]
    assert scored < 600


def test_empty_tables(spark, vocabularies):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "ra to")], "item_id long, text string")
    assert fertility.judged_documents(none, vocabularies[1]).count() == 0
    assert alignment.aligned_documents(none, *vocabularies).count() == 0
    assert ball_tree.search(none, items).count() == 0
    assert ball_tree.search(table(spark, ["ra to"]), items.limit(0)).count() == 0
