"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A three-letter sequence is the product of its
letters' vectors, each rotated by its place in the sequence; a text is the sum of its sequences.  The
sums of the labelled texts of a language form its prototype, and a text gets the language whose
prototype has the highest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.workers import releasing

DIMENSIONS = 1024
LETTERS = 4096  # letter vectors; code points beyond share them
UNKNOWN = "und"
_CHUNK = 1024
_AT_ONCE = 64  # texts that a task holds as Python strings; a whole batch of them would take several times its size

_codebook: np.ndarray | None = None
_letter: np.ndarray | None = None


def _letters() -> np.ndarray:
    """Rotated letter vectors by place (3), letter and dimension; row 0 is the word boundary."""
    global _codebook
    if _codebook is None:
        base = np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (LETTERS, DIMENSIONS))
        _codebook = np.stack([np.roll(base, 2 - place, axis=1) for place in range(3)])
    return _codebook


def _letter_of() -> np.ndarray:
    """Letter number of every code point: 0 for what is no letter, else 1 and up."""
    global _letter
    if _letter is None:
        known = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)
        _letter = np.where(known, np.arange(0x110000) % (LETTERS - 1) + 1, 0).astype(np.int16)
    return _letter


def text_vector(text: str) -> np.ndarray | None:
    """Bundle of all three-letter sequences of the whole text, or None if it has no letter."""
    codes = _letter_of()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0])).astype(np.int64)
    codes = codes[(codes > 0) | np.concatenate(([True], codes[:-1] > 0))]  # one boundary between words
    grams, counts = np.unique((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:], return_counts=True)
    first, second, third = _letters()
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    for i in range(0, len(grams), _CHUNK):
        g = grams[i:i + _CHUNK]
        bound = first[g // LETTERS ** 2] * second[g // LETTERS % LETTERS] * third[g % LETTERS]
        total += counts[i:i + _CHUNK].astype(np.float32) @ bound.astype(np.float32)
    return total


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages and their prototypes, one unit vector each."""
    languages: list[str]
    prototypes: np.ndarray

    def closest(self, text: str | None) -> tuple[str, float]:
        """Language of a text and its cosine with that prototype, from 0 to 1."""
        vector = text_vector(text) if text and self.languages else None
        length = 0.0 if vector is None else float(np.linalg.norm(vector))
        if vector is None or not length:
            return UNKNOWN, 0.0
        cosines = self.prototypes @ (vector / length)
        best = int(np.argmax(cosines))
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0))


def _values(column: pa.Array) -> Iterator[str | None]:
    """All values of a column, of which only few are Python strings at a time."""
    for i in range(0, len(column), _AT_ONCE):
        yield from column.slice(i, _AT_ONCE).to_pylist()


def learn_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Prototypes from all rows of ``labelled`` (text, lang) with a language and a letter.

    Each text counts by its direction, whatever its length.  Tasks send one sum per language; only
    the prototypes themselves reach the driver.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(_values(batch["text"]), _values(batch["lang"])):
                vector = text_vector(text)
                if vector is not None and (length := np.linalg.norm(vector)):
                    total[lang] = total.get(lang, 0) + (vector / length).astype(np.float64)
        if total:
            yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.float64()))],
                                  ["lang", "total"])

    usable = labelled.select("text", "lang").filter("text is not null and lang is not null")
    rows = (usable.mapInArrow(releasing(sums), "lang string, total array<double>")
            .select("lang", F.posexplode("total").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
            .select("lang", "v.x").orderBy("lang").collect())
    prototypes = np.array([r.x for r in rows], dtype=np.float32).reshape(len(rows), DIMENSIONS)
    lengths = np.linalg.norm(prototypes, axis=1, keepdims=True)
    return LanguageProfiles([r.lang for r in rows], prototypes / np.maximum(lengths, 1e-9))


def identify(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``docs`` with lang_pred and score, from the text alone.

    A text that is null or has no letter gets "und" and 0, as does every text when nothing was
    learned.  Ties go to the language that sorts first.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [shared.value.closest(t) for t in _values(texts)]
                yield pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                                  pa.array([score for _, score in found], pa.float64())], ["lang_pred", "score"])
        return releasing(identified)(batches)

    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(F.struct("*").alias("doc"), predicted("text").alias("found")).select(*kept, "found.*")


def with_known_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """The rows of ``docs`` that ``identify`` gives a language, with all their columns as they were."""
    rows = docs.select("text", F.struct("*").alias("doc"))
    known = identify(rows, profiles).filter(F.col("lang_pred") != UNKNOWN)
    return known.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def held_out(doc_id: Column) -> Column:
    """Rows kept out of learning, to measure accuracy on: a quarter, by the identifier's checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
