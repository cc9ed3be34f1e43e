"""Aligned tokens against a plain version that encodes whole texts and compares all ends."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from fareline.llm import alignment, bpe


@pytest.fixture(scope="module")
def files():
    """The byte-level tokenizer's ranks, and the piece tokenizer's model."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as pieces:
        return bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken")), pieces.read()


def byte_alphabet():
    """The letter that the tokenizer's own file writes for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def plain_groups(text, byte_level, pieces):
    """Groups of (a ids, b ids) of a whole text."""
    letters = byte_alphabet()
    encoding = byte_level.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoding.ids, encoding.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, pieces.id_to_piece(i)) for i in pieces.encode(text))]
    whole = (" " + text).encode()
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return []
    ends_a, ends_b = ([*accumulate(len(t) for _, t in side)] for side in (a, b))
    common = sorted(set(ends_a) & set(ends_b))
    return [([i for (i, _), e in zip(a, ends_a) if low < e <= high], [i for (i, _), e in zip(b, ends_b) if low < e <= high])
            for low, high in zip([0, *common], common)]


def plain(texts, byte_level, pieces):
    found = [plain_groups(t or "", byte_level, pieces) for t in texts]
    counts = Counter(pair for groups in found for pair in {(x, y) for a, b in groups for x in a for y in b})
    highest = Counter()
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    rows = []
    for groups in found:
        links = [(x, y) for a, b in groups for x in a for y in b]
        rows.append((sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
                     ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)))
    return rows


def made_texts():
    """Made-up texts with signs that the tokenizers treat each in their own way."""
    rng = random.Random(5)
    parts = ["the", "The", "tokenization", "don't", "12345", "3.14", "Straße", "你好世界", "\U0001f600", "ﬁ", "½", "é", "x" * 30,
             "\x00", "\x1c", " ", "　", "\r\n", "\n", "\t", "  ", "    ", "<s>", "</s>", "<|endoftext|>", "<0x0A>", "==", ")", "été"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", " ", "", "  "]) for _ in range(rng.randint(1, 40))) for _ in range(150)]
    return [*texts, None, "", " ", "  ", "\n", " a", "a ", "a▁b", "▁", "same text", "same text", "\n" * 500, "ab" * 3000]


def test_alignment_equals_plain_version(spark, files):
    texts = made_texts()
    byte_level = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    byte_level.encode_special_tokens = True
    docs = spark.createDataFrame([(i + 2 ** 60, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, groups string, pair int").repartition(4)
    found = {r.doc_id - 2 ** 60: tuple(r)[1:] for r in alignment.align(docs, *files).collect()}
    assert [found[i] for i in range(len(texts))] == plain(texts, byte_level, pieces)


def test_rows_without_or_with_the_same_id_stay_apart(spark, files):
    docs = spark.createDataFrame([(None, "one two"), (2 ** 60 + 1, "one"), (2 ** 60 + 1, "one")], "doc_id long, text string").coalesce(1)
    rows = alignment.align(docs, *files).collect()
    assert sorted((r.doc_id or 0, r.n_groups) for r in rows) == [(0, 2), (2 ** 60 + 1, 1), (2 ** 60 + 1, 1)]
    assert [r.doc_id for r in rows if r.n_groups == 2] == [None]
    assert alignment.align(docs.limit(0), *files).collect() == []


def test_galloping_search_equals_binary_search():
    rng = np.random.default_rng(1)
    longer = np.unique(rng.integers(0, 5000, 2000))
    ends = np.unique(rng.integers(0, 5200, 300))
    begin = np.maximum(np.searchsorted(longer, ends) - rng.integers(0, 400, len(ends)), 0)
    assert (alignment.gallop(ends, longer, begin) == np.searchsorted(longer, ends)).all()
