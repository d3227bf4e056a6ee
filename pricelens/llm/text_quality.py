"""Quality scores from hashed word n-grams and logistic regression.

A text's words, runs of punctuation and pairs of both are hashed into a fixed number
of slots.  Its score is the sparse dot product of the slots it fills with the
learned weights.  Weights are learned one document at a time by
follow-the-regularised-leader updates: each slot has its own learning rate, and
slots that say nothing keep a weight of exactly zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, per_text, stored
from pricelens.sources.tables import read_table

#: Labelled documents to learn from, and how often each is shown.
SAMPLE_DOCUMENTS, PASSES = 10_000, 3
#: Slots are numbered with this many bits; the last one is the bias.
SLOT_BITS = 18
SLOTS = 1 << SLOT_BITS
#: Learning rate and its start, and how strongly weights are held at and near zero.
ALPHA, BETA, L1, L2 = 5.0, 1.0, 0.1, 0.1
#: Bytes of a text hashed together.
BLOCK = 1 << 20

_SPACE, _LETTER, _MARK = 0, 1, 2
_KIND = np.full(256, _MARK, dtype=np.int8)
_KIND[[*b" \t\n\x0b\x0c\r"]] = _SPACE
_KIND[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = _LETTER
_KIND[[*range(ord("0"), ord("9") + 1)]] = _LETTER
_random = np.random.default_rng(0)
#: A random odd number per byte, capitals like small letters, and the factor between places of a word.
_CODES = _random.integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_PAIR = np.uint64(0xC2B2AE3D27D4EB4F)


def blocks(raw: bytes) -> Iterator[bytes]:
    """The text in parts that end where a word does."""
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + BLOCK)
        end = len(raw) if end < 0 else end
        yield raw[start:end]
        start = end


def token_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word and each run of punctuation, in order."""
    data = np.frombuffer(raw, dtype=np.uint8)
    kind = _KIND[data]
    starts = np.flatnonzero(np.diff(kind, prepend=np.int8(-1)))
    lengths = np.diff(starts, append=len(data))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max(initial=0)), _FACTOR))
    hashes = np.add.reduceat(_CODES[data] * powers[place], starts) if len(starts) else np.zeros(0, np.uint64)
    return hashes[kind[starts] != _SPACE]


def slots(text: str | None) -> np.ndarray:
    """The distinct slots that a text fills, the bias among them."""
    parts = [token_hashes(block) for block in blocks((text or "").encode())]
    single = np.concatenate([np.zeros(0, np.uint64), *parts])
    pairs = (single[:-1] ^ (single[1:] * _PAIR)) * _FACTOR
    numbers = np.unique((np.concatenate([single * _FACTOR, pairs]) >> np.uint64(64 - SLOT_BITS)).astype(np.int64))
    return np.append(numbers[numbers < SLOTS - 1], SLOTS - 1)


def values(filled: np.ndarray) -> np.ndarray:
    """What each slot counts for: together one, so length says nothing, and one for the bias."""
    out = np.full(len(filled), 1 / max(1, len(filled) - 1) ** 0.5)
    out[-1] = 1.0
    return out


def probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


class Learner:
    """Weights in follow-the-regularised-leader form: sums of gradients and of their squares."""

    def __init__(self) -> None:
        self.sums, self.squares = np.zeros(SLOTS), np.zeros(SLOTS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        held = np.where(at == SLOTS - 1, 0.0, L1) if isinstance(at, np.ndarray) else np.append(np.full(SLOTS - 1, L1), 0.0)
        rate = (BETA + np.sqrt(self.squares[at])) / ALPHA + L2
        return np.where(np.abs(sums) <= held, 0.0, (np.sign(sums) * held - sums) / rate)

    def see(self, filled: np.ndarray, label: int) -> None:
        own, x = self.weights(filled), values(filled)
        gradient = (probability(own @ x) - label) * x
        squares = self.squares[filled]
        grown = squares + gradient**2
        self.sums[filled] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / ALPHA * own
        self.squares[filled] = grown


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from ``(doc_id, text)`` and ``(doc_id, label)`` rows; label 1 is what a high score stands for.

    Learns from the SAMPLE_DOCUMENTS labels of 0 or 1 whose id hash is lowest, on whole texts, in an
    order that depends on the ids alone.  Repeated labels count once.  The documents stream through one
    task, which holds the weights and no texts.  Without any label all scores are 0.5.
    """
    chosen = (
        labels.filter("label in (0, 1) and doc_id is not null").select("doc_id", F.col("label").cast("int").alias("label"))
        .distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(SAMPLE_DOCUMENTS)
    )
    filled = per_text(lambda: lambda text: slots(text).tolist(), "array<int>", "text")
    shown = stored(docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "label", filled.alias("slots")), "quality-sample")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for batch in batches:
            for label, own in zip(batch["label"].to_pylist(), batch["slots"]):
                learner.see(own.values.to_numpy(), label)
        found = learner.weights()
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at])], ["slot", "weight"])

    passes = shown.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(PASSES))))
    one_stream = passes.repartition(1).sortWithinPartitions("turn", F.xxhash64("doc_id", "turn"), "doc_id", "label", "slots")
    weights = np.zeros(SLOTS)
    for slot, weight in one_stream.select("label", "slots").mapInArrow(train, "slot int, weight double").collect():
        weights[slot] = weight
    return weights


def quality_of(weights: np.ndarray, text_column: str = "text") -> Column:
    """The probability of label 1 for each text; null and empty texts get the bias alone."""
    def make() -> Callable[[str | None], float]:
        def score(text: str | None) -> float:
            filled = slots(text)
            return probability(weights[filled] @ values(filled))
        return score

    return per_text(make, "double", text_column)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from two thirds of the labelled ones."""
    def held_out(doc_id: str) -> Column:
        return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))

    docs = documents(spark, data_dir, "doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = learn(docs, labels.filter(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_of(weights).alias("score")).select(
        "*", (F.col("score") >= 0.5).cast("int").alias("predicted"))
