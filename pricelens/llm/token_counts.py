"""Token counts of byte-pair vocabularies, without making token ids.

A text is split into the vocabulary's pieces.  Each piece starts as one symbol
per byte in a linked list; a heap holds the adjacent pairs that can merge, and
the pair of lowest rank (leftmost among equals) is merged until none is left.
A piece has as many tokens as bytes less merges.  Pieces repeat, so each task
remembers their counts.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable
from functools import cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, per_text, vocabulary_path

#: How byte-level vocabularies split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Pieces whose counts a task remembers before it starts anew.
REMEMBERED = 1_000_000


def byte_letters() -> str:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters for themselves, the others by the characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class PairMerges:
    """Merge ranks of a vocabulary, with symbols numbered so that pairs are looked up fast."""

    def __init__(self, merges: list[tuple[str, str]]):
        self.number = {c: i for i, c in enumerate(byte_letters())}
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            merged = self.number.setdefault(a + b, len(self.number))
            self.ranks[self.number[a], self.number[b]] = rank, merged

    def count(self, piece: bytes) -> int:
        """Tokens of one piece."""
        ranks, size = self.ranks, len(piece)
        symbols: list[int | None] = list(piece)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        heap = [(found[0], i, found[1], pair)
                for i, pair in enumerate(zip(piece, piece[1:])) if (found := ranks.get(pair))]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, merged, (a, b) = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= size or symbols[j] != b:
                continue  # one of the two has merged with another neighbour since
            merges += 1
            symbols[i], symbols[j] = merged, None
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if found := ranks.get((merged, symbols[k])):
                    heapq.heappush(heap, (found[0], i, found[1], (merged, symbols[k])))
            if (h := before[i]) >= 0 and (found := ranks.get((symbols[h], merged))):
                heapq.heappush(heap, (found[0], h, found[1], (symbols[h], merged)))
        return size - merges


class _Counts(dict):
    """Token counts by piece, worked out when first asked for."""

    def __init__(self, merges: PairMerges):
        super().__init__()
        self.merges = merges

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[piece] = self.merges.count(piece.encode())
        return n


@cache
def _load(path: str) -> tuple[_Counts, list[str]]:
    with open(path, encoding="utf-8") as f:
        vocabulary = json.load(f)
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in vocabulary["model"]["merges"]]
    return _Counts(PairMerges(merges)), [t["content"] for t in vocabulary["added_tokens"]]


def counter(path: str) -> Callable[[str | None], tuple]:
    """A function that gives a text's UTF-8 bytes and tokens; special strings count as one token each."""
    counts, special = _load(path)
    pieces = regex.compile(PIECES)
    specials = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")

    def count(text: str | None) -> tuple:
        text = text or ""
        parts = specials.split(text)
        tokens = len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces.findall(p))) for p in parts)
        return len(text.encode()), tokens

    return count


def count_tokens(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes`` and ``n_tokens``.

    ``vocabulary`` is the path of a byte-level vocabulary file, the same on every
    worker.  Null texts count as empty; other columns are ignored.
    """
    return docs.select(
        F.col(id_column).alias("doc_id"),
        per_text(lambda: counter(vocabulary), "struct<n_bytes bigint, n_tokens bigint>", text_column).alias("s"),
    ).select("doc_id", "s.*")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document has, and which exceed a context of 512."""
    counted = count_tokens(documents(spark, data_dir, "doc_id", "text"), vocabulary_path(VOCABULARY, tokenizer_dir))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
