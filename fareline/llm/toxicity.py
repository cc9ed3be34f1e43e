"""Toxic texts by a weighted lexicon.

Texts are folded first: lower case, Latin letters without accents, all other signs as blanks.  In a word
with Latin letters, look-alike letters of other scripts and digits that stand for letters become Latin
letters too; words of another script keep theirs, so the lexicon learns them as well.  A lexicon of word
beginnings, each weighted by how much likelier it is in toxic texts, is learned from labelled
documents and matched in one pass by an Aho-Corasick automaton.  Matches inside an exception
phrase do not count.  The sum of weights is set against the text's length.
"""

from __future__ import annotations

import math
import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import Scratch, appended, spans, text_bytes

#: At most about this many labelled documents of each kind are learned from.
SAMPLE = 5_000
PREFIX_LETTERS = range(4, 13)
#: Log odds from which on a word beginning enters the lexicon.
LEAST_WEIGHT = 2.5
DECISION = 0.7

# Letters of other scripts and signs that stand in for Latin letters, each group with its letter.
LOOKALIKES = {
    "a": "аαɑ@4", "b": "ьβ8", "c": "сϲ", "d": "ԁ", "e": "еεє3€", "g": "ɡ9", "h": "һн", "i": "іιı1!|",
    "j": "јϳ", "k": "кκ", "l": "ӏ", "m": "м", "n": "пη", "o": "оο0", "p": "рρ", "q": "ԛ", "r": "г",
    "s": "ѕ5$", "t": "тτ7", "u": "υц", "v": "νѵ", "w": "ѡԝω", "x": "хχ", "y": "уγ", "z": "ᴢ2",
}


def _folding() -> tuple[np.ndarray, np.ndarray]:
    """What each character becomes by itself, and in a word with Latin letters."""
    alone = np.full(0x110000, ord(" "), np.uint32)
    for code in range(0xA0, 0x110000):
        letter = chr(code)
        if letter.isalpha():
            alone[code] = ord(letter.lower()[0])
    for code in [*range(0x250), *range(0xFF21, 0xFF5B)]:  # Latin letters, and the full-width ones
        plain = unicodedata.normalize("NFKD", chr(code).lower())[0]
        if "a" <= plain <= "z":
            alone[code] = ord(plain)
    among = np.where(alone < 128, alone, ord(" ")).astype(np.uint32)
    for letter, others in LOOKALIKES.items():
        for other in others:
            among[[ord(other), ord(other.upper()[0])]] = ord(letter)
    return alone, among


_ALONE, _AMONG_LATIN = _folding()


def _folded(codes: np.ndarray) -> str:
    alone, among = _ALONE[codes], _AMONG_LATIN[codes]
    blank = (alone == ord(" ")) & (among == ord(" "))
    word = np.cumsum(blank, dtype=np.int32)
    latin = np.zeros(int(word[-1]) + 1 if len(word) else 0, bool)
    latin[word[(alone < 128) & (alone != ord(" "))]] = True
    return np.where(latin[word], among, alone).tobytes().decode("utf-32-le")


def fold(data: np.ndarray, starts: np.ndarray) -> list[str]:
    """Folded texts, each between two blanks; one sign for each character of the text."""
    out = []
    for first, end in spans(starts, 1 << 18):
        raw = data[starts[first]:starts[end]]
        folded = _folded(np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32))
        ahead = np.zeros(len(raw) + 1, np.int64)
        np.cumsum((raw & 0xC0) != 0x80, out=ahead[1:])
        at = ahead[starts[first:end + 1] - starts[first]].tolist()
        out += [f" {folded[a:b]} " for a, b in zip(at, at[1:])]
    return out


def _neighbours_of(phrases: set[str]):
    """Each occurrence of a phrase with a hash of the words beside it."""

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text in fold(*text_bytes(batch.column("text"))):
                words = ["", *text.split(), ""]
                for before, word, after in zip(words, words[1:], words[2:]):
                    own = [p for k in PREFIX_LETTERS if k <= len(word) and (p := f" {word[:k]}") in phrases]
                    if f" {word} " in phrases:
                        own.append(f" {word} ")
                    if own:
                        beside = zlib.crc32(f"{before} {after}".encode())
                        found.update((p, beside) for p in own)
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in found], pa.string()),
                                              pa.array([b for _, b in found], pa.int64())], ["phrase", "neighbours"])

    return neighbours


@dataclass
class Lexicon:
    """Weights of word beginnings (a leading blank marks the word's start), exception phrases in
    folded letters, and the length-normalised sum from which on a text counts as toxic."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    cut: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for phrase, weight in self.weights.items():
            found.add_word(phrase, (len(phrase), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if not len(found):
            return None
        found.make_automaton()
        return found

    def evidence(self, texts: list[str], automaton: ahocorasick.Automaton | None) -> np.ndarray:
        sums = np.zeros(len(texts))
        for i, text in enumerate(texts if automaton else []):
            matches = list(automaton.iter(text))
            if matches:
                exempt = [(end - size, end) for end, (size, weight) in matches if weight is None]
                total = sum(weight for end, (size, weight) in matches if weight is not None and not any(
                    a <= end - size and end <= b for a, b in exempt))
                sums[i] = total / math.sqrt(1 + text.count(" "))
        return sums

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """0 to 1; :data:`DECISION` at the cut."""
        return evidence / (evidence + self.cut * (1 / DECISION - 1))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word beginnings and whole words with the number of toxic and of other texts that have them."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(fold(*text_bytes(batch.column("text"))), batch.column("toxic").to_pylist()):
            words = {w for w in text.split() if len(w) >= PREFIX_LETTERS[0]}
            counts[toxic].update({f" {w[:k]}" for w in words for k in PREFIX_LETTERS if k <= len(w)})
            counts[toxic].update(f" {w} " for w in words)
    phrases = list(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays(
        [pa.array(phrases, pa.string()), *(pa.array([c[p] for p in phrases], pa.int64()) for c in reversed(counts))],
        ["phrase", "toxic", "other"])


def learn(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = (), sample: int = SAMPLE) -> Lexicon:
    """A lexicon from documents (doc_id, text) and labels (doc_id, toxic 0 or 1; null: not used).

    About ``sample`` documents of each kind are learned from, chosen by a hash of their ids.  That
    bounds the lexicon; all its entries and exceptions are kept.
    ``exceptions`` are phrases in which nothing counts; words that only clean texts have join them
    if they begin like a lexicon entry.  Without labels of both kinds the lexicon is empty.
    """
    scratch = Scratch(docs.sparkSession, "toxicity")
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    plain = {w for phrase in exceptions for w in fold(*text_bytes(pa.array([phrase])))}
    if len(sizes) < 2:
        return Lexicon({}, plain)
    share = F.when(F.col("toxic") == 1, sample / sizes[1]).otherwise(sample / sizes[0])
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = scratch.keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "sample")
    n = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Lexicon({}, plain)
    counted = scratch.keep(texts.mapInArrow(_beginnings, "phrase string, toxic long, other long")
                           .groupBy("phrase").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "phrases")
    weight = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("other") + 0.5) / (n[0] + 1))
    # An entry must be in more toxic texts than one of many rare words is by chance.
    support = max(3, math.ceil(9 / math.log((n[0] + n[1]) / n[1])))
    likely = (counted.withColumn("weight", weight).where(f"weight >= {LEAST_WEIGHT} and toxic >= {support}")
            .select("phrase", "weight", "toxic"))
    # Copies of one toxic text share all its words; an insult stands among different neighbours.
    places = texts.where("toxic = 1").mapInArrow(
        _neighbours_of({r.phrase for r in likely.collect()}), "phrase string, neighbours long")
    varied = places.groupBy("phrase").agg(F.count_distinct("neighbours").alias("places")).where(f"places >= {support}")
    best = likely.join(varied, "phrase").where("places >= toxic / 3")
    weights: dict[str, float] = {}
    for row in sorted(best.collect(), key=lambda r: (len(r.phrase), r.phrase)):
        if not any(row.phrase[:k] in weights for k in range(2, len(row.phrase))):
            weights[row.phrase] = row.weight
    starts = docs.sparkSession.createDataFrame([(k,) for k in weights], "start string") if weights else None
    if starts is not None:
        clean = counted.where("phrase like '% ' and toxic = 0 and other >= 2").join(
            F.broadcast(starts), F.expr("startswith(phrase, start)")).select("phrase").distinct()
        plain |= {r.phrase for r in clean.collect()}
    lexicon = Lexicon(weights, plain)
    seen = appended(texts, {"evidence": "double"}, "text", lambda data, starts: [
        pa.array(lexicon.evidence(fold(data, starts), lexicon.automaton()))]).select("toxic", "evidence").toPandas()
    lexicon.cut = _best_cut(seen["evidence"].to_numpy(), seen["toxic"].to_numpy())
    return lexicon


def _best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The cut with the fewest errors on the labelled texts, midway between its neighbours."""
    order = np.argsort(evidence)
    sums, wrong = evidence[order], np.cumsum(toxic[order] == 1) - np.cumsum(toxic[order] == 0)
    last_of_value = np.append(sums[1:] != sums[:-1], True)
    best = int(np.flatnonzero(last_of_value)[np.argmin(wrong[last_of_value])])
    above = sums[best + 1] if best + 1 < len(sums) else sums[best] + 1
    return max(float(sums[best] + above) / 2, 1e-3)


def with_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "toxicity") -> DataFrame:
    """``docs`` with each text's toxicity: 0 to 1, higher if likelier toxic; null and empty texts 0."""

    built: list[ahocorasick.Automaton | None] = []  # once in each task

    def scores(data: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
        if not built:
            built.append(lexicon.automaton())
        return [pa.array(lexicon.score(lexicon.evidence(fold(data, starts), built[0])))]

    return appended(docs, {column: "double"}, "text", scores)
