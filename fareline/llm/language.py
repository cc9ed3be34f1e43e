"""The language of a text, by Bloom filters of n-grams that answer for all languages at once.

Every slot of the filter is a bit mask with one bit per language.  An n-gram's slots, combined by
AND, give all languages that have it.  A text's language is the one with the most of its n-grams,
after taking off those that its filter would show by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.texts import Scratch, appended, spans, text_bytes

UNKNOWN = "und"
#: At most about this many documents of each language are learned from.
SAMPLE = 3_000
#: Slots of the filters, at least; there are eight for each n-gram of the language with most of them.
SLOTS = 1 << 20
HASHES = (0x9E3779B1, 0x85EBCA77)
#: An n-gram is in a language's filter if it is at least this common there, compared with the
#: language where it is most common.
SHARE = 0.5

_LETTER = regex.compile(r"\p{L}").search
_LETTERS = np.full(256, ord(" "), np.uint32)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _upper, _lower in zip(range(65, 91), range(97, 123)):
    _LETTERS[[_upper, _lower]] = _lower


def ngrams(data: np.ndarray) -> np.ndarray:
    """The four bytes that start at each byte, A-Z as a-z and other ASCII signs as blanks."""
    codes = np.append(_LETTERS[data], np.full(3, ord(" "), np.uint32))
    n = len(data)
    return codes[:n] | codes[1:n + 1] << np.uint32(8) | codes[2:n + 2] << np.uint32(16) | codes[3:n + 3] << np.uint32(24)


def _slots(grams: np.ndarray, size: int) -> list[np.ndarray]:
    shift = np.uint32(32 - (size.bit_length() - 1))
    return [(grams * np.uint32(m)) >> shift for m in HASHES]


@dataclass
class LanguageFilters:
    """``masks[g][slot]`` has bit i if language 64 * g + i uses the slot; ``chance`` is how often
    each filter says yes to an n-gram it does not hold, ``shuffled`` how often to one of the
    language's letters in random order."""

    languages: list[str]
    masks: list[np.ndarray]
    chance: np.ndarray
    shuffled: np.ndarray

    def counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """(texts, languages): how many of each text's n-grams each language has."""
        out = np.zeros((len(starts) - 1, len(self.languages)))
        for first, end in spans(starts, 1 << 20):
            part, at = data[starts[first]:starts[end]], starts[first:end + 1] - starts[first]
            if not len(part):
                continue
            slots = _slots(ngrams(part), len(self.masks[0]))
            for group, mask in enumerate(self.masks):
                found = np.bitwise_and.reduce([mask[s] for s in slots])
                for bit in range(min(64, len(self.languages) - 64 * group)):
                    has = np.zeros(len(part) + 1, np.int64)
                    np.cumsum((found >> mask.dtype.type(bit)) & mask.dtype.type(1), out=has[1:])
                    out[first:end, 64 * group + bit] = has[at[1:]] - has[at[:-1]]
        return out

    def decide(self, data: np.ndarray, starts: np.ndarray, letters: np.ndarray, strict: bool = False
               ) -> tuple[list[str], np.ndarray]:
        """Each text's language, and by how much it leads: 1 alone, near 0.5 when two tie.  If
        ``strict``, a text needs as many n-grams of a language as its letters show in random order."""
        if not self.languages:
            return [UNKNOWN] * len(letters), np.zeros(len(letters))
        sizes = np.diff(starts)[:, None]
        found = self.counts(data, starts)
        if strict:
            letters = letters & (found >= sizes * self.shuffled).any(1)
        counts = np.maximum((found - sizes * self.chance) / (1 - self.chance), 0) + 0.5
        best = counts.argmax(1)
        top = counts[np.arange(len(best)), best]
        second = np.partition(counts, -2, axis=1)[:, -2] if counts.shape[1] > 1 else np.zeros(len(best))
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters)],
                np.where(letters, top / (top + second), 0.0))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist())
        data, starts = text_bytes(batch.column("text"))
        owner = np.repeat(languages, np.diff(starts))
        grams = ngrams(data)
        for language in set(languages.tolist()):
            found, n = np.unique(grams[owner == language], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)],
                ["lang", "gram", "n"])


def learn(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters from documents with columns doc_id, text and lang; rows without text or lang are
    not used.  About ``sample`` documents of each language are learned from, chosen by a hash of
    their ids; all their telling n-grams are kept."""
    scratch = Scratch(docs.sparkSession, "language")
    rows = docs.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    share = F.lit(0.0)
    for language, size in sizes.items():
        share = F.when(F.col("lang") == language, sample / size).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    counted = scratch.keep(chosen.select("lang", "text").mapInArrow(_counted, "lang string, gram long, n long")
                           .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counted.join(F.broadcast(totals), "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = rates.groupBy("gram").agg(F.max("rate").alias("most"), F.sum("n").alias("seen"))
    # No more than the sampled documents have.
    found = rates.join(most, "gram").where(f"seen >= 2 and rate >= {SHARE} * most").select("lang", "gram").toPandas()
    size = max(SLOTS, 1 << int(8 * found["lang"].value_counts().max() - 1).bit_length()) if len(found) else SLOTS
    masks = [np.zeros(size, np.uint8 if len(languages) <= 8 else np.uint64) for _ in range(0, len(languages), 64)]
    chance, shuffled = np.zeros(len(languages)), np.zeros(len(languages))
    letters = counted.groupBy("lang", F.expr("gram & 255").alias("letter")).agg(F.sum("n").alias("n")).toPandas()
    for i, language in enumerate(languages):
        mask = masks[i // 64]
        bit = mask.dtype.type(1 << i % 64)
        grams = found["gram"][found["lang"] == language].to_numpy(np.uint32)
        slots = _slots(grams, size)
        for own in slots:
            mask[own] |= bit
        chance[i] = np.mean(mask & bit != 0) ** len(slots)
        own, share = letters[letters["lang"] == language], np.zeros(256)
        share[own["letter"]] = own["n"] / max(own["n"].sum(), 1)
        held = share[grams.view(np.uint8).reshape(-1, 4)].prod(1).sum()
        shuffled[i] = held + (1 - held) * chance[i]
    return LanguageFilters(languages, masks, chance, shuffled)


def with_language(docs: DataFrame, filters: LanguageFilters, language: str = "lang_pred",
                  score: str = "lang_score", strict: bool = False) -> DataFrame:
    """``docs`` with each text's language and by how much it leads, 0 to 1; a text that is null or
    has no letter is ``und`` with score 0.  If ``strict``, so is a text that has fewer n-grams of
    every language than that language's letters show in random order."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def decided(data: np.ndarray, starts: np.ndarray) -> list[pa.Array]:
        raw = data.tobytes()
        letters = np.array([_LETTER(raw[a:b].decode()) is not None for a, b in zip(starts.tolist(), starts[1:].tolist())], bool)
        languages, scores = shared.value.decide(data, starts, letters, strict)
        return [pa.array(languages, pa.string()), pa.array(scores)]

    return appended(docs, {language: "string", score: "double"}, "text", decided)
