"""Collocations against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from fareline.llm import collocations


def plain(rows, max_words, least, top, covered):
    """The same result from counting every phrase in dictionaries."""
    counts, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, max_words + 1):
                counts.update((lang, tuple(found[i:i + size])) for i in range(len(found) - size + 1))
    out = []
    frequent = {k: a for k, a in counts.items() if a >= least and len(k[1]) > 1}
    inside = {}
    for (lang, longer), a in frequent.items():
        for size in range(2, len(longer)):
            for i in range(len(longer) - size + 1):
                key = lang, longer[i:i + size]
                inside[key] = max(inside.get(key, 0), a)
    for (lang, phrase), a in frequent.items():
        if 100 * inside.get((lang, phrase), 0) >= covered * a:
            continue
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        score, _, left, right = min((1000000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        out.append((lang, " ".join(phrase), a, left, right, words[lang], score))
    ranked = []
    for lang in words:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i + 1, *r[1:]) for i, r in enumerate(own[:top])]
    return sorted(ranked)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "ab", "c", "dé", "x'y", "new", "york", "city", "你好", "\x1fq"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(n))

    made = [(text(rng.randint(0, 60)), rng.choice(["en", "en", "pt br", None])) for _ in range(300)]
    made += [("new york city new york city new", "en")] * 12 + [("a a a a a a a a", "fr")] * 4
    return [*made, (None, "en"), ("", None), (" ., \n", "de"), ("one", "de"), (text(40000), "en")]


@pytest.mark.parametrize("max_words, least, top, covered", [(3, 10, 2000, 50), (2, 3, 7, 50), (4, 4, 100, 80)])
def test_collocations_equal_plain_counts(spark, rows, max_words, least, top, covered):
    docs = spark.createDataFrame([(t, g, 1, 0.5) for t, g in rows], "text string, lang string, n long, score double")
    found = collocations.collocations(docs.repartition(5), max_words, least, top, covered)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(rows, max_words, least, top, covered)


def test_texts_longer_than_a_block_are_cut_between_pieces(spark, rows, monkeypatch):
    long = [(" ".join(t or "" for t, _ in rows[:100]) + ". no end " * 3, "en"), ("x y " * 900, "en"), ("x y.", "en")]
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 700)
    data, starts = collocations.text_bytes(collocations.pa.array([t for t, _ in long]))
    parts, texts = collocations._cut_long(data, starts, 700)
    assert len(parts) > 10 and set(starts) <= set(parts) and texts.tolist() == sorted(texts.tolist())
    raw = data.tobytes()
    assert b"".join(raw[a:b] for a, b in zip(parts, parts[1:])) == raw
    assert all(b in starts or raw[b - 1:b] in b".,;:!?\n\x0b\x0c\r" for b in parts.tolist())
    docs = spark.createDataFrame(long, "text string, lang string").coalesce(1)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == plain(long, 3, 10, 2000, 50)


def test_large_counts_stay_exact(spark):
    a, left, right = 123_456_789_012, 923_456_789_013, 723_456_789_011
    row = spark.createDataFrame([(a, [left], [right])], "a long, heads array<long>, tails array<long>")
    assert row.select(collocations._weakest_cut().alias("at")).first().at.score == 1000000 * a * a // (left * right)


def test_no_documents_give_no_collocations(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations.collocations(empty).collect() == []
