"""Encode a corpus with byte-level BPE, merging each distinct word only once.

Every text is split once.  Texts are gathered into blocks; a block keeps, for each text, the places of
its words in the list of the block's distinct words, and sends that list, packed, to the buckets that the
words' hashes name.  A bucket encodes each distinct word and answers the blocks with the ids.  Blocks then
put the ids in the places of the words.  So words travel once per block instead of once per occurrence,
and the merging work follows the vocabulary of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.llm.byte_level import Vocabulary
from salesmart.llm.workers import few, release_memory, releasing

BLOCK_CHARS = 10 << 20
BUCKETS = 256           # whatever the size of the corpus, so messages grow with the number of blocks only
TEXTS_SENT = 64
KNOWN_WORDS = 1 << 19   # encoded words of a bucket that a task remembers; it forgets them all when full
# A blank between two visible characters always begins a new piece, so what lies between can be encoded
# on its own.
CUT = re.compile(r"(?<=\S)(?= \S)")
END = b"\xff"  # occurs in no UTF-8 text

# A row is either a text with the places of its words or a block's words for one bucket.
SPLIT = "block long, doc_id long, places binary, bucket int, words binary"
_SPLIT = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("places", pa.binary()), ("bucket", pa.int32()),
                    ("words", pa.binary())])
ENCODED = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("n_tokens", pa.int64())])


_COMPRESSOR, _DECOMPRESSOR = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def _pack(data: bytes) -> bytes:
    return _COMPRESSOR.compress(data)


def _unpack(data: bytes) -> bytes:
    return _DECOMPRESSOR.decompress(data)


class _Pieces:
    """Consecutive pieces of an array, to be put together in any order."""

    AT_ONCE = 1 << 18

    def __init__(self, data: np.ndarray, lengths: np.ndarray):
        self.data, self.lengths = data, lengths.astype(np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths

    def join(self, wanted: np.ndarray) -> bytes:
        return b"".join(self._joined(wanted[i:i + self.AT_ONCE]) for i in range(0, len(wanted), self.AT_ONCE))

    def _joined(self, wanted: np.ndarray) -> bytes:
        lengths = self.lengths[wanted]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.begins[wanted] - ends + lengths, lengths)
        return self.data[shift + np.arange(len(shift))].tobytes()


class _Block:
    """Texts split into words, each word as its place in a list of distinct ones."""

    def __init__(self, number: int):
        self.number, self.size = number, 0
        self.place: defaultdict[str, int] = defaultdict()
        self.place.default_factory = self.place.__len__     # a new word gets the next number
        self.texts: list[tuple[int | None, np.ndarray]] = []

    def add(self, doc_id: int | None, text: str) -> None:
        words = CUT.split(text) if text else []
        self.texts.append((doc_id, np.fromiter(map(self.place.__getitem__, words), "<u4", len(words))))
        self.size += len(text)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """The texts, then the distinct words for each bucket; places are in order of the buckets."""
        words = list(self.place)
        self.place.clear()
        for i, word in enumerate(words):    # one by one, so that they aren't all there twice
            words[i] = word.encode()
        buckets = np.fromiter(map(zlib.crc32, words), dtype=np.int64, count=len(words)) % BUCKETS
        # Words with a common beginning lie side by side, which packs well.
        order = np.lexsort((np.array(words, dtype="S8").view(">u8") if words else [], buckets))
        place = np.empty(len(words), dtype="<u4")
        place[order] = np.arange(len(words))
        for i in range(0, len(self.texts), TEXTS_SENT):
            some = self.texts[i:i + TEXTS_SENT]
            yield self._batch(doc_id=[d for d, _ in some], places=[_pack(place[found].tobytes()) for _, found in some])
        ends = np.cumsum(np.bincount(buckets, minlength=BUCKETS))
        words = list(map(words.__getitem__, order.tolist()))
        sent = {b: _pack(END.join(words[begin:end])) for b, (begin, end) in enumerate(pairwise([0, *ends.tolist()])) if begin < end}
        yield self._batch(bucket=list(sent), words=list(sent.values()))

    def _batch(self, **columns: list) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        columns["block"] = [self.number] * n
        return pa.record_batch([pa.array(columns.get(f.name, [None] * n), f.type) for f in _SPLIT], schema=_SPLIT)


def _split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = _Block(TaskContext.get().partitionId() << 32)
    for some in few(batches, TEXTS_SENT):
        for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist()):
            block.add(doc_id, text or "")
            if block.size >= BLOCK_CHARS:
                yield from block.rows()
                block = _Block(block.number + 1)
    yield from block.rows()


class _WordEncoder:
    """Encodes distinct words many at a time.

    A word that begins with a blank and ends in a visible character is a piece of its own between others
    of its kind, so they are encoded as one text and the ids are told apart by their bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        sizes = np.zeros(max(vocabulary.token_bytes) + 1, dtype=np.int64)
        sizes[list(vocabulary.token_bytes)] = [len(t) for t in vocabulary.token_bytes.values()]
        self.sizes = sizes
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[bytes]) -> None:
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        joined = []
        for word in words:
            if word not in self.known:
                text = word.decode()
                if len(text) > 1 and text[0] == " " and not text[1].isspace() and not text[-1].isspace():
                    joined.append(word)
                else:
                    self.known[word] = np.array(self.vocabulary.encode(text), dtype="<u4").tobytes()
        if joined:
            ids = np.array(self.vocabulary.encode(b"".join(joined).decode()), dtype="<u4")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in joined]), side="right") * 4
            data, begin = ids.tobytes(), 0
            for word, end in zip(joined, ends.tolist()):
                self.known[word] = data[begin:end]
                begin = end


def _words_only(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pc.is_valid(batch["words"]))


def _reassembled(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Ids of every text of a block: answers in order of their buckets follow the places."""
    release_memory()
    lengths, data = [np.empty(0, "<u4")], [np.empty(0, "<u4")]
    for packed, n in zip(*(answers.sort_by("bucket")[c].to_pylist() for c in ("ids", "n_words"))):
        answer = np.frombuffer(_unpack(packed), dtype="<u4")
        lengths.append(answer[:n])
        data.append(answer[n:])
    ids = _Pieces(np.concatenate(data), np.concatenate(lengths))
    texts = texts.filter(pc.is_valid(texts["places"])).select(["doc_id", "places"])
    return pa.Table.from_batches((_encoded(some, ids) for some in few(texts.to_batches(), TEXTS_SENT)), ENCODED)


def _encoded(texts: pa.RecordBatch, ids: _Pieces) -> pa.RecordBatch:
    found = [ids.join(np.frombuffer(_unpack(p), dtype="<u4")) for p in texts["places"].to_pylist()]
    return pa.record_batch([texts["doc_id"], pa.array(found, pa.binary()), pa.array([len(i) // 4 for i in found], pa.int64())],
                           schema=ENCODED)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ids (little-endian unsigned 32-bit) and n_tokens of every whole text of ``docs``.

    A null or empty text has no ids.  Rows are encoded each on their own, repeated ones too; an empty
    table gives no rows.  Special tokens are not recognised: their text is ordinary text.  Other
    columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current = _WordEncoder(shared.value), None
        for batch in batches:
            answers, sizes = [], []
            for bucket, packed in zip(batch["bucket"].to_pylist(), batch["words"].to_pylist()):
                if bucket != current:
                    encoder.known, current = {}, bucket
                words = _unpack(packed).split(END)
                encoder.learn(words)
                ids = [encoder.known[w] for w in words]
                answers.append(_pack(np.array([len(i) // 4 for i in ids], dtype="<u4").tobytes() + b"".join(ids)))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch["block"], batch["bucket"], pa.array(answers, pa.binary()), pa.array(sizes, pa.int32())],
                ["block", "bucket", "ids", "n_words"])

    # Both consumers take whole rows of one exchange, so Spark makes it, and splits the texts, only once.
    split = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(releasing(_split), SPLIT).repartition("block")
    answers = (split.mapInArrow(_words_only, SPLIT).repartition("bucket").sortWithinPartitions("bucket")
               .mapInArrow(releasing(answer), "block long, bucket int, ids binary, n_words int"))
    return split.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _reassembled, "doc_id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with column decoded: the bytes of its ids, looked up in the token table."""
    table = vocabulary.token_bytes
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    shared = encoded.sparkSession.sparkContext.broadcast(_Pieces(
        np.frombuffer(b"".join(tokens), dtype=np.uint8), np.array([len(t) for t in tokens])))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in few(batches, TEXTS_SENT):
            found = [None if i is None else shared.value.join(np.frombuffer(i, dtype="<u4")) for i in some["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(found, pa.binary())], [*some.schema.names, "decoded"])

    columns = [f for f in encoded.schema if f.name != "decoded"]
    return encoded.select(*[f.name for f in columns]).mapInArrow(releasing(decode), T.StructType([*columns, T.StructField("decoded", T.BinaryType())]))
