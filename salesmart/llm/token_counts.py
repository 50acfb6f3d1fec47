"""Count tokens of texts of any length.

Huge documents are encoded in overlapping chunks.  The last part of a chunk is encoded a second
time from its own start, and the two token sequences are spliced where both have a boundary that
no longer context could move.  An overlap without such a boundary is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.byte_level import Vocabulary

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 200

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21)]] = True
_VISIBLE_ASCII = np.zeros(256, dtype=bool)
_VISIBLE_ASCII[0x21:0x7F] = True


def token_ends(vocabulary: Vocabulary, text: str) -> np.ndarray:
    """Byte offsets at which the tokens of ``text`` end; special tokens in it count as themselves."""
    ids = vocabulary.encode(text, special=True)
    return np.cumsum([len(vocabulary.token_bytes[i]) for i in ids], dtype=np.int64)


def _stable_boundary(left: np.ndarray, right: np.ndarray, overlap: bytes) -> int | None:
    """Last common token boundary inside the overlap that lies before white space and after a
    visible ASCII character.

    No pre-token and no special token runs from a visible character into white space, so the text
    is split there whatever surrounds it.
    """
    common = np.intersect1d(left, right, assume_unique=True)
    common = common[(common > 0) & (common < len(overlap))]
    data = np.frombuffer(overlap, dtype=np.uint8)
    common = common[_VISIBLE_ASCII[data[common - 1]] & _SPACE[data[common]]]
    return int(common[-1]) if len(common) else None


def count_tokens(vocabulary: Vocabulary, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of the whole text, exactly as if it were encoded in one piece."""
    counted, begin, width = 0, 0, overlap
    while len(text) - begin > chunk + width:
        middle, stop = begin + chunk, begin + chunk + width
        shared = text[middle:stop].encode()
        ends = token_ends(vocabulary, text[begin:stop])
        ahead = ends[-1] - len(shared)
        splice = _stable_boundary(ends - ahead, token_ends(vocabulary, text[middle:stop]), shared)
        if splice is None:
            width *= 2
            continue
        counted += int(np.searchsorted(ends, ahead + splice, side="right"))
        begin, width = middle + len(shared[:splice].decode()), overlap
    return counted + len(vocabulary.encode(text[begin:], special=True))


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with n_tokens, the number of tokens of each whole text.

    A null or empty text has none.  Every row is counted on its own; an existing column n_tokens is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([count_tokens(shared.value, t) if t else 0 for t in texts], dtype="int64")

    return docs.withColumn("n_tokens", count("text"))
