"""Packing tokenised documents into training sequences of a fixed length.

Harmonic packing: class ``j`` takes the pieces of which exactly ``j`` fill a
sequence, so a sequence is closed by counting its pieces and nothing is ever
searched.  Every task fills its own sequences while it reads, in one pass and
without a shuffle; it holds at most one open sequence per class.

A document may be cut.  Whole sequences come off first.  A rest that would
leave much room in its own class gives up a piece of the next class's full
size, and what remains is classed again.  At the end of a task the pieces of
its open sequences are laid end to end and cut to full sequences; the last few
tokens go to sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, vocabulary_path

CAPACITY = 4096
#: Share of a sequence that may stay empty to spare a document another cut.
SLACK = 1 / 64
VOCABULARY = "word_bpe_49k.json"
END_ID = 2

#: Words whose ids a worker remembers before it starts anew.
REMEMBERED = 1_500_000
#: Documents tokenised together, and bytes of ids handed back together.
_TOGETHER, _OUT_BYTES = 500, 8_000_000

_COLUMNS = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class WordIds:
    """Token ids as little-endian unsigned 32-bit numbers, for vocabularies that drop white
    space: a text's ids are then those of its words, and words repeat."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def of(self, texts: list[str | None]) -> list[bytes]:
        words = [(text or "").encode().split() for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        for at in range(0, len(new), 200):
            self._learn(new[at:at + 200])
        return [b"".join(map(self.known.__getitem__, own)) for own in words]

    def _learn(self, words: list[bytes]) -> None:
        """Tokenises new words as one text, which is faster than one by one, and parts the ids by where they stand."""
        plain = [w.decode() for w in words]
        found = self.tokenizer.encode(" ".join(plain), add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        ends = np.searchsorted([start for start, _ in found.offsets], np.cumsum([len(w) + 1 for w in plain]))
        for word, start, end in zip(words, [0, *ends], ends):
            self.known[word] = ids[start:end].tobytes()


@cache
def _word_ids(path: str) -> WordIds:
    """One per worker, so that its later tasks go on with the words it knows."""
    return WordIds(path)


@dataclass(frozen=True, slots=True)
class Piece:
    """Some consecutive ids of a document; ``start`` counts the document's ids before them."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return (replace(self, ids=self.ids[:4 * size]),
                replace(self, start=self.start + size, ids=self.ids[4 * size:]))


Sequence = list[Piece]


class Packer:
    """Packs one task's documents; ``add`` and ``close`` give the sequences that are complete."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity = capacity
        self.slack = int(capacity * SLACK)
        self.open: dict[int, Sequence] = defaultdict(list)

    def add(self, piece: Piece) -> Iterator[Sequence]:
        while len(piece):
            count = self.capacity // len(piece)
            if count == 0 or self.capacity - count * len(piece) > self.slack:
                count += 1
                own, piece = piece.cut(self.capacity // count)
            else:
                own, piece = piece.cut(len(piece))
            self.open[count].append(own)
            if len(self.open[count]) == count:
                yield self.open.pop(count)

    def close(self) -> Iterator[Sequence]:
        rest = [piece for count in sorted(self.open) for piece in self.open[count]]
        self.open.clear()
        left = sum(map(len, rest))
        pieces = iter(rest)
        piece = next(pieces, None)
        while left:
            room = min(self.capacity, 1 << (left.bit_length() - 1))
            left -= room
            sequence: Sequence = []
            while room:
                own, after = piece.cut(min(room, len(piece)))
                sequence.append(own)
                room -= len(own)
                piece = after if len(after) else next(pieces, None)
            yield sequence


def _rows(sequences: Iterable[Sequence], first_id: int) -> Iterator[tuple]:
    for number, sequence in enumerate(sequences, first_id):
        offset = 0
        for p in sequence:
            yield p.doc_id, p.start, len(p), p.ids, p.doc_tokens, number, offset
            offset += len(p)


def pack(docs: DataFrame, vocabulary: str, end_id: int = END_ID, capacity: int = CAPACITY,
         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: the document's id, where the piece starts in it, its length and ids
    (little-endian unsigned 32-bit), the document's tokens, and its sequence and place there.

    ``vocabulary`` is the path of a vocabulary file that drops white space, the same on
    every worker.  Every document ends with ``end_id``, so a null or empty text is one
    token.  Repeated rows are packed as often as they occur; other columns are ignored.
    ``capacity`` has to be a power of two.
    """
    kind = docs.schema[id_column].dataType
    schema = f"doc_id {kind.simpleString()}, {_COLUMNS}"
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, packer = _word_ids(vocabulary), Packer(capacity)

        def sequences() -> Iterator[Sequence]:
            for batch in batches:
                for at in range(0, batch.num_rows, _TOGETHER):
                    part = batch.slice(at, _TOGETHER)
                    for doc_id, ids in zip(part.column(0).to_pylist(), word_ids.of(part.column(1).to_pylist())):
                        yield from packer.add(Piece(doc_id, len(ids) // 4 + 1, 0, ids + end))
            yield from packer.close()

        rows, size = [], 0
        for row in _rows(sequences(), TaskContext.get().partitionId() << 33):
            rows.append(row)
            size += len(row[3])
            if size > _OUT_BYTES:
                yield as_batch(rows)
                rows, size = [], 0
        if rows:
            yield as_batch(rows)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens stand in sequences of 4096, with a checksum of each piece."""
    packed = pack(documents(spark, data_dir, "doc_id", "text"), vocabulary_path(VOCABULARY, tokenizer_dir))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
