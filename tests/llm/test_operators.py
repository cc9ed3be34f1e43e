"""The text operators against brute-force versions, on small rows built here: nulls, empty texts,
repeated texts, a very long one, and extra columns with the operators' own names."""

import os
import random
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fareline.llm import (
    binary_search, bpe, chat, context_tree, language, lattice, minhash, packing, repeats, toxicity)

SCHEMA = "doc_id long, text string, lang string, component_id long, score double"


def made_texts():
    """Made-up prose with copies, near copies and a shared passage."""
    rng = random.Random(7)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(300)]

    def prose(n):
        return " ".join(rng.choice(words) for _ in range(n))

    passage, texts = prose(40), [prose(rng.randint(1, 120)) for _ in range(40)]
    texts += [texts[3], texts[3].upper(), texts[5] + " zz", texts[6] + " " + passage, passage + "\n" + texts[7]]
    near = prose(100).split()
    for _ in range(12):
        near[rng.randrange(100)] = rng.choice(words)
        texts.append(" ".join(near))
    return [*texts, None, "", "  \n", "one two", "One  two", "é ñ 你好 \U0001f600 x", prose(6000)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "xx", 1, 0.5) for i, t in enumerate(made_texts())], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def all_pairs_groups(texts):
    """(shingles, smallest linked id, kept) of each text, from comparing all pairs."""
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a])
             if x and y and 100 * len(x & y) >= 75 * len(x | y)]
    label = list(range(len(sets)))
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def groups_found(docs):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs).collect()}


def test_near_duplicates_match_all_pairs(docs, empty):
    assert groups_found(docs) == all_pairs_groups(made_texts())
    assert minhash.near_duplicates(empty).count() == 0


def test_edited_copies_of_one_text_match_all_pairs(spark):
    """Made-up copies with few to many changed words: some link with the text in their middle,
    some only with each other, some with nothing."""
    rng = random.Random(11)
    base, texts = [f"w{rng.randrange(5000)}" for _ in range(200)], []
    for i in range(150):
        copy = list(base)
        for at in rng.sample(range(200), rng.randrange(1, 14)):
            copy[at] = f"x{rng.randrange(5000)}"
        texts.append(" ".join(copy[:200 - i % 7]))
        if i % 10 == 0:
            texts.append(texts[-1] + " and more")
    expected = all_pairs_groups(texts)
    assert 1 < len({component for _, component, _ in expected.values()}) < len(texts)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert groups_found(rows) == expected


def test_repeats_match_a_scan_of_all_strings(docs, empty):
    first, want = set(), {}
    for i, text in enumerate(made_texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        for k, string in enumerate(strings):
            if string in first:
                gone[k:k + 50] = b"\1" * 50
        first.update(strings)
        want[i] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 0
    assert repeats.without_repeats(empty).count() == 0


def test_different_text_beside_a_common_line_stays(spark):
    """Made-up texts, chosen because the hashes of what surrounds their common line agree in 40 bits."""
    line = "read the terms before you go on: "
    pairs = [("tcygzfmlrxzryooegqnltcyhryzvbl", "reyjuiwxjajbjltwkpcqnnginjlnye"),
             ("wapacmjmrsuenbdzzyjlvmrasfxbci", "ybbrrklqsydivundknclnfehygcmob")]
    rows = spark.createDataFrame([(i, line + end) for i, end in enumerate(sum(pairs, ()))], "doc_id long, text string")
    assert {r.n_removed for r in repeats.without_repeats(rows).collect()} == {0}


def test_bpe_matches_the_library_and_decodes(docs, empty):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.token_bytes(ranks), special_tokens={})
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    texts = made_texts()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, np.uint32).tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert bpe.encode(empty, ranks).count() == 0


def test_packing_keeps_all_tokens_without_gaps(docs, empty):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    library, texts = Tokenizer.from_str(tokenizer), made_texts()
    rows = packing.packed_documents(docs, tokenizer, end_id=1, length=512).orderBy("doc_id", "piece").collect()
    ids: dict = {}
    for row in rows:
        ids.setdefault(row.doc_id, []).extend(np.frombuffer(row.ids, np.uint32).tolist())
    assert ids == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}
    sequences: dict = {}
    for row in rows:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    assert len(sequences) <= 1 + -(-sum(map(len, ids.values())) // 512)
    assert packing.packed_documents(empty, tokenizer, end_id=1).count() == 0


def test_chat_reads_back_what_was_formatted(spark):
    # Made-up turns that hold the template's own marks.
    turns = [("user", "<|end|> <\\|x <<|"), ("assistant", "a<|text|>\\"), (None, None), ("<|turn|>", "|>"), ("assistant", "é")]
    rows = [(c, t, r, x, "extra") for c in range(3) for t, (r, x) in enumerate(turns)]
    df = spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, formatted string")
    for row in chat.format_chats(df).collect():
        raw = row.formatted.encode()
        assert chat.read_chat(raw) == [((r or "").encode(), (t or "").encode()) for r, t in turns]
        assert [chat.unescape(raw[s.start:s.end]).decode() for s in row.learned] == ["a<|text|>\\", "é"]
    assert chat.format_chats(df.limit(0)).count() == 0


def test_model_gives_probabilities():
    """Over all next bytes, the chances sum to one in seen and unseen contexts."""
    data = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    keys, counts = np.unique(context_tree.contexts(data, np.array([0, len(data)]))[0], return_counts=True)
    longer = context_tree.subtree(keys, counts)
    tops = [levels[0].shorter(bit) for bit, levels in enumerate(longer)]
    roots = []
    for bit, top in enumerate(tops):
        one = context_tree.Level(*top)
        roots.append([context_tree.Level(*one.shorter(bit)), one])
    for context in (keys[0] >> np.uint64(8), np.uint64(0x6162726163), np.uint64(0x7A7A7A7A7A)):
        following = context << np.uint64(8) | np.arange(256, dtype=np.uint64)
        assert np.isclose((10 ** context_tree.code_lengths(following, roots, longer)).sum(), 1)


def test_scores_cover_all_texts(docs, empty):
    rows = context_tree.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert len(rows) == len(made_texts()) and all(r.score < 0 and r.n_known <= r.n_tokens for r in rows)
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0
    assert all(r.n_known == 0 for r in context_tree.score_texts(docs, F.lit(False)).collect())


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((5, 32))
    vectors = [(base[i % 5] + 0.1 * rng.standard_normal(32)).tolist() for i in range(60)]
    vectors += [vectors[0], vectors[0], None, [], [0.0] * 32, [float("nan")] * 32, [1.0, 2.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    x = np.array(vectors[:62])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= lattice.COSINE).sum(1) - 1
    got = {r.vec_id: r for r in lattice.near_vectors(df).collect()}
    assert [got[i].n_links for i in range(62)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(62, 67))
    codes = binary_search.with_codes(df)
    assert codes.count() == 63
    own = {r.id: r.code & (1 << 64) - 1 for r in codes.collect()}
    found = binary_search.nearest_codes(codes, codes.where("id < 3"), 7).orderBy("query_id", "rank").collect()
    for q in range(3):
        want = sorted(((own[q] ^ c).bit_count(), i) for i, c in own.items())[:7]
        assert [(r.distance, r.id) for r in found if r.query_id == q] == want


def test_held_out_toxicity_and_language(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    lexicon = toxicity.learn(docs, labels.where("doc_id % 3 != 1"))
    scored = toxicity.with_toxicity(docs, lexicon).join(labels.where("doc_id % 3 = 1"), "doc_id")
    right = scored.select(F.avg(((F.col("toxicity") >= toxicity.DECISION).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.93
    filters = language.learn(docs.where("doc_id % 4 != 2"))
    found = language.with_language(docs.where("doc_id % 4 = 2"), filters)
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_folding_finds_disguised_words_but_not_exceptions(spark):
    # Made-up insult in look-alike letters and digits.
    lexicon = toxicity.Lexicon({" scoundrel": 4.0}, {" scoundrel days "}, cut=0.5)
    rows = spark.createDataFrame([(0, "you ѕc0undrel"), (1, "the film Scoundrel Days"), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(rows, lexicon).collect()}
    assert got[0] > toxicity.DECISION and got[1] == got[2] == got[3] == 0


def test_unlabelled_and_empty_tables(docs, empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.with_toxicity(docs, toxicity.learn(docs, labels)).agg(F.max("toxicity")).first()[0] == 0
    found = language.with_language(docs, language.learn(empty))
    assert {r.lang_pred for r in found.select("lang_pred").distinct().collect()} == {language.UNKNOWN}


def test_documents_stay_when_no_language_is_known(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.drop_unreadable(docs.sparkSession, unlabelled, "").collect()
    assert {r.doc_id for r in kept} == {i for i, t in enumerate(made_texts()) if t and t.strip()}
    assert {r.lang for r in kept} == {None}


def test_texts_in_no_known_language_are_dropped(spark, data_root):
    """Held-out documents all stay; made-up random letters and a text in another script go."""
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    readable, rng = docs.where(F.col("text").rlike(r"\p{L}")), random.Random(5)
    odd = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n)) for n in (100, 5000)] + ["我能吞下玻璃而不伤身体。"]
    odd_rows = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(odd)], "doc_id long, text string, lang string")
    held_out = readable.where("doc_id % 4 = 2").union(odd_rows)
    found = language.with_language(held_out, language.learn(docs.where("doc_id % 4 != 2")), strict=True)
    assert {r.doc_id for r in found.where(F.col("lang_pred") == language.UNKNOWN).collect()} == {-1, -2, -3}
    kept = corpus_pipeline.drop_unreadable(spark, readable.union(odd_rows), "")
    assert kept.where("doc_id < 0").count() == 0 and kept.count() == readable.count()


def test_repeated_rows_leave_one_and_rows_without_id_none(docs):
    kept = corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs, "")
    no_id = docs.limit(2).withColumn("doc_id", F.lit(None).cast("long"))
    again = corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs.union(docs).union(no_id), "")
    assert again.columns == docs.columns and set(again.collect()) == set(kept.collect()) and again.count() == kept.count()


def test_pipeline_runs_on_odd_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct().count()
    assert 0.5 * 200 < kept <= 200


def test_toxicity_learns_words_of_any_script(spark):
    # Made-up Cyrillic and Greek words; half of the texts hold one that marks them as toxic.
    rng = random.Random(11)
    plain = ["".join(rng.choice("абвгдежзиклмнопрстуфхцчшщ") for _ in range(6)) for _ in range(80)]
    rows = [(i, " ".join(rng.choices(plain, k=20) + (["мерзавец"] if i % 2 else ["κακός"]) + rng.choices(plain, k=5)), i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(docs.select("doc_id", "text").where("doc_id < 300"), docs.select("doc_id", "toxic"))
    scored = toxicity.with_toxicity(docs.where("doc_id >= 300"), lexicon).collect()
    assert all((r.toxicity >= toxicity.DECISION) == bool(r.toxic) for r in scored)
