"""Passages that repeat back to back: runs of words with a period.

A run is a stretch of words in which words one period apart are equal, at least
three periods and MIN_LENGTH words long, and as long as it can be.

Runs are found through a dictionary of basic factors: for each power of two, every
stretch of that many words has a number, equal stretches the same.  Let a run have
a period of more than half and at most all of such a length.  Each stretch inside it then has
its next occurrence exactly one period on, so neighbouring positions whose
successors are equally far form a progression, which starts where the run starts
and ends one period and one stretch before its end.  Each run comes out of one
length only, whole and once.  Stretches that occur once are dropped on the way, as
longer ones from there occur once as well, so ordinary prose costs a few sorts.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.common import per_text

MIN_LENGTH, MIN_PERIODS = 24, 3

Run = tuple[int, int, int]  # start, length, period in words


def successors(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the keys that occur more than once: positions, distance to the next occurrence (0: none), and number.

    ``at`` holds the keys' positions in ascending order.
    """
    order = np.argsort(keys, kind="stable")
    sorted_keys, places = keys[order], at[order]
    same = sorted_keys[1:] == sorted_keys[:-1]
    distance = np.zeros(len(keys), dtype=np.int64)
    distance[:-1][same] = (places[1:] - places[:-1])[same]
    repeated = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    names = np.concatenate([[0], np.cumsum(~same)])
    back = np.argsort(places[repeated], kind="stable")
    return places[repeated][back], distance[repeated][back], names[repeated][back]


def progressions(at: np.ndarray, distance: np.ndarray, size: int) -> Iterator[Run]:
    """Runs with a period in (size/2, size], from the next occurrences of stretches of ``size`` words."""
    near = (2 * distance > size) & (distance <= size)
    at, distance = at[near], distance[near]
    if len(at):
        breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(distance) != 0)) + 1
        first, last = np.concatenate([[0], breaks]), np.concatenate([breaks - 1, [len(at) - 1]])
        length = at[last] - at[first] + size + distance[first]
        long = length >= np.maximum(MIN_LENGTH, MIN_PERIODS * distance[first])
        yield from zip(at[first][long].tolist(), length[long].tolist(), distance[first][long].tolist())


def runs(words: list[bytes]) -> list[Run]:
    """All runs, by start and then period."""
    numbers: dict[bytes, int] = {}
    keys = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    found: list[Run] = []
    at, size = np.arange(len(words)), 1
    while len(at) > 1:
        at, distance, names = successors(keys, at)
        found += progressions(at, distance, size)
        # A stretch twice as long is known by the numbers of its halves.
        half = np.searchsorted(at, at + size)
        whole = half < len(at)
        whole[whole] = at[half[whole]] == at[whole] + size
        keys = names[whole] * (len(words) + 1) + names[half[whole]]
        at, size = at[whole], 2 * size
    return sorted(found, key=lambda r: (r[0], r[2]))


def first_periods(words: list[bytes], found: list[Run]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not found:
        return words
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in found:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def read(text: str | None) -> tuple[list[Run], Run | None, str]:
    words = (text or "").encode().split()
    found = runs(words)
    strongest = max(found, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    return found, strongest, b" ".join(first_periods(words, found)).decode()


_RUN = "struct<start: bigint, length: bigint, period: bigint>"


def repetition(text_column: str = "text") -> Column:
    """A struct of ``runs``, ``strongest`` (most periods; ties to the lowest start, then period; null
    without runs) and ``collapsed``, the words joined by single spaces with each run cut to its first period.

    Null texts count as empty.
    """
    def fields(text: str | None) -> tuple:
        def named(r: Run | None) -> dict | None:
            return r and dict(zip(("start", "length", "period"), r))

        found, strongest, collapsed = read(text)
        return [named(r) for r in found], named(strongest), collapsed

    return per_text(lambda: fields, f"struct<runs: array<{_RUN}>, strongest: {_RUN}, collapsed: string>", text_column)


def periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's number of runs, its strongest run, and digests of all runs and of the collapsed text.

    One row per row of ``docs``; other columns are ignored.
    """
    lines = F.transform("r.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.col("r.strongest")
    return docs.select(F.col(id_column).alias("doc_id"), repetition(text_column).alias("r")).select(
        "doc_id", F.size("r.runs").cast("bigint").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * r.strongest.length div r.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("r.collapsed", 256).alias("collapsed_sha256"))
