"""The queries over a data folder against plain Python versions, on tables written here."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fareline.llm import bpe, context_tree, language, lattice, minhash, queries, repeats, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_rows():
    """Made-up documents: prose with a shared passage, copies, rude ones, and odd texts."""
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 6))) for _ in range(120)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage = prose(30)
    texts = [prose(rng.randint(1, 60)) for _ in range(30)]
    texts += [f"{prose(8)} {passage} {prose(8)} {passage} x", f"{passage}\n{prose(20)}", f"{prose(3)} {passage} {texts[4]}",
              texts[2].upper(), None, "", " \n ", "12 34 ?!", "é 你好 \U0001f600 Straße"]
    texts += [prose(12) + (" scoundrel wretch" if i % 2 else " friend") for i in range(40)]
    return [(3 * i + 1, text, "xx" if i % 3 else "yy") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def folder(spark, scratch_dir):
    path = f"{scratch_dir}/text-queries"
    rows = made_rows()
    spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int("wretch" in (t or ""))) for i, t, _ in rows], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


class PlainTree:
    """Context-tree weighting with a dictionary of [zeros, ones] per context and decided bits."""

    def __init__(self, texts, depth=context_tree.DEPTH):
        self.depth, self.counts, self.longer, self.known = depth, defaultdict(lambda: [0, 0]), defaultdict(set), {}
        for text in texts:
            for context, prefix, bit in self.decisions(text):
                for d in range(depth + 1):
                    self.counts[context[:d], prefix][bit] += 1
                    if d:
                        self.longer[context[:d - 1], prefix].add(context[:d])

    def decisions(self, text):
        """(bytes before, nearest first; bits decided; next bit) for each bit of a text and its end."""
        data = b"\xff" * self.depth + (text or "").encode() + b"\xff"
        for at in range(self.depth, len(data)):
            bits = f"{data[at]:08b}"
            for k in range(8):
                yield data[at - self.depth:at][::-1], bits[:k], int(bits[k])

    def weighted(self, context, prefix):
        """(log of the node's weighted probability, share that stays with its own estimate)."""
        key = context, prefix
        if key not in self.known:
            zeros, ones = self.counts[key]
            own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
            if len(context) == self.depth:
                self.known[key] = own, 1.0
            else:
                below = sum(self.weighted(c, prefix)[0] for c in self.longer[key])
                both = np.logaddexp(own, below) - math.log(2)
                self.known[key] = both, math.exp(own - math.log(2) - both)
        return self.known[key]

    def score(self, text):
        total = 0.0
        for context, prefix, bit in self.decisions(text):
            one, chance, left = 0.5, 0.0, 1.0
            for d in range(self.depth + 1):
                if (context[:d], prefix) not in self.counts:
                    break
                zeros, ones = self.counts[context[:d], prefix]
                one, stay = (ones + 0.5) / (zeros + ones + 1), self.weighted(context[:d], prefix)[1]
                chance += left * stay * one
                left *= 1 - stay
            chance += left * one
            total += math.log10(chance if bit else 1 - chance)
        return total


def test_log_probabilities_match_plain_counts_and_a_plain_tree(spark, folder):
    rows = made_rows()
    tokens = {i: [*WORD.findall(lower(text)), None] for i, text, _ in rows}
    learned = Counter(t for i, ts in tokens.items() if remainder(i, 7) != 2 for t in ts)
    n, v = sum(learned.values()), len(learned)
    tree = PlainTree([text for i, text, _ in rows if remainder(i, 7) != 2])
    got = {r.doc_id: r for r in queries.document_log_probability(spark, folder).collect()}
    assert got.keys() == tokens.keys() and any(r.held_out for r in got.values())
    for i, text, _ in rows:
        row = got[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            remainder(i, 7) == 2, len(tokens[i]), sum(learned[t] > 0 for t in tokens[i]), n)
        assert math.isclose(row.base_score, sum(math.log10((learned[t] + 1) / (n + v + 1)) for t in tokens[i]), rel_tol=1e-9)
        assert math.isclose(row.score, tree.score(text), rel_tol=1e-5)


def test_repeats_report_spans_and_what_is_left(spark, folder):
    seen, want = set(), {}
    for i, text, _ in sorted(made_rows(), key=lambda r: r[0]):
        data = (text or "").encode()
        gone, strings = bytearray(len(data)), [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(strings):
            if string in seen:
                gone[k:k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in queries.documents_without_repeats(spark, folder).collect()}
    assert got == want and max(w[2] for w in want.values()) > 0


def test_token_digests_match_the_libraries(spark, folder):
    texts = {i: text or "" for i, text, _ in made_rows()}
    tokenizers = os.environ["TOKENIZER_DIR"]
    ranks = bpe.token_bytes(bpe.read_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")))
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: r[1:] for r in queries.document_token_round_trip(spark, folder).collect()}
    for i, text in texts.items():
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert got[i] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())

    words = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    pieces = queries.packed_training_sequences(spark, folder).collect()
    assert {p.doc_id for p in pieces} == texts.keys()
    for p in pieces:
        ids = np.array([*words.encode(texts[p.doc_id], add_special_tokens=False).ids, 1], "<u4")
        assert (p.piece, p.start, p.length, p.ids_crc32) == (0, 0, len(ids), zlib.crc32(ids.tobytes()))


def test_toxicity_and_language_columns(spark, folder):
    rows = {i: text for i, text, _ in made_rows()}
    toxic = {r.doc_id: r for r in queries.document_toxicity(spark, folder).collect()}
    assert {i: r.held_out for i, r in toxic.items()} == {i: remainder(i, 3) == 1 for i in rows}
    assert {i for i, r in toxic.items() if r.predicted} == {i for i, text in rows.items() if "wretch" in (text or "")}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= toxicity.DECISION) for r in toxic.values())
    found = {r.doc_id: r for r in queries.document_language(spark, folder).collect()}
    assert {i: r.held_out for i, r in found.items()} == {i: remainder(i, 4) == 2 for i in rows}
    assert {i for i, r in found.items() if r.lang_pred == language.UNKNOWN} == {
        i for i, text in rows.items() if not any(c.isalpha() for c in text or "")}
    assert {r.lang_pred for r in found.values()} <= {"xx", "yy", language.UNKNOWN}


def test_embedding_groups_and_neighbours_match_all_pairs(spark, scratch_dir):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((12, 64))
    vectors = [base[i % 12] + rng.uniform(0.05, 0.3) * rng.standard_normal(64) for i in range(200)]
    vectors += [vectors[7], 3 * vectors[7], rng.standard_normal(64)]
    ids = rng.permutation(1000)[:len(vectors)].tolist()
    path = f"{scratch_dir}/vector-queries"
    spark.createDataFrame([*zip(ids, map(np.ndarray.tolist, vectors)), (2000, None), (2100, [0.0] * 64)],
                          "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= lattice.COSINE
    label = np.array(ids)
    for _ in ids:
        label = np.where(near, label[None, :], label.max()).min(1)
    want = {i: (int(n) - 1, int(c), i == c) for i, n, c in zip(ids, near.sum(1), label)} | {i: (0, i, True) for i in (2000, 2100)}
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in queries.embedding_near_duplicates(spark, path).collect()}
    assert got == want and len({c for _, c, _ in want.values()}) < len(ids)

    asked = {i for i in ids if i % 100 == 0}
    found = queries.nearest_embedding_codes(spark, path).collect()
    assert {r.query_id for r in found} == asked and all(len([r for r in found if r.query_id == q]) == 10 for q in asked)


def test_a_text_longer_than_a_block(spark):
    """Made-up random letters, longer than any block or part of one, around a passage of another text."""
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz      ", np.uint8)
    noise = letters[np.random.default_rng(9).integers(0, len(letters), 13 << 20)].tobytes().decode()
    passage = "the same sixty bytes or more stand in two made up documents: 0123456789"
    long_text = noise[:7 << 20] + passage + noise[7 << 20:]
    docs = spark.createDataFrame([(1, passage), (2, long_text), (3, long_text + " end")], "doc_id long, text string")
    left = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert left[1] == (len(passage), 0, 0, passage.encode())
    assert left[2] == (len(long_text), len(passage), 1, noise.encode())
    assert left[3] == (len(long_text) + 4, len(long_text), 1, b" end")
    groups = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    words = long_text.split()
    assert groups[2] == (len({tuple(words[i:i + 5]) for i in range(len(words) - 4)}), 2) and groups[3][1] == 2
