"""Language identification by cross-parsing.

A text is cut into phrases, each the longest stretch that occurs in a
language's labelled texts.  The better those describe the text, the fewer
phrases it takes.  The language with the fewest wins, each phrase weighted by
what it costs to point into those texts (the logarithm of their size), so
languages with more labelled text have no advantage.

A suffix automaton per language finds the longest matches, across words.  Its
steps are laid out as a table, with which many stretches of text are read at
the same time, one letter of each per step.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import documents, row_key

#: Labelled documents per language to learn from, at most, and bytes of text that they have together.
SAMPLE_DOCUMENTS, REFERENCE_BYTES = 300, 100_000
#: Bytes of a text read in one go.  Phrases end there, in every language alike.
STRETCH = 256
#: Bytes of text read at the same time, unless a single text has more.
AT_ONCE = 1 << 22

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
#: A byte that no UTF-8 text has; it fills up the last stretch of a text.
_FILL = b"\xff"


def running_text(text: str | None) -> bytes:
    """The words in lower case with a space after each; nothing if no letter is among them."""
    words = _WORD.findall((text or "").lower())
    return " ".join([*words, ""]).encode() if any(map(str.isalpha, chain.from_iterable(words))) else b""


class SuffixAutomaton:
    """Accepts every stretch of the texts it was built from."""

    def __init__(self, texts: Iterable[bytes]):
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for text in texts:
            state = 0
            for letter in text:
                state = self._extend(state, letter)

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.steps) - 1

    def _extend(self, state: int, letter: int) -> int:
        if letter in self.steps[state]:
            return self._exact(state, letter)
        new = self._state(self.length[state] + 1, 0, {})
        while state >= 0 and letter not in self.steps[state]:
            self.steps[state][letter] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, letter)
        return new

    def _exact(self, state: int, letter: int) -> int:
        """The state for the longest string of ``state`` plus ``letter``, split off if longer strings share it."""
        target = self.steps[state][letter]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = copy
        while state >= 0 and self.steps[state].get(letter) == target:
            self.steps[state][letter] = copy
            state = self.link[state]
        return copy


class PhraseCounter:
    """An automaton's steps as a table with a row per state and a column per letter.

    An entry is twice the place of the next state's row, plus one where a phrase begins: at the
    start, and where the last phrase can't go on.  A letter that the texts lack is a phrase of its own.
    """

    def __init__(self, automaton: SuffixAutomaton):
        steps = automaton.steps
        known = sorted(steps[0])
        width = len(known) + 2
        self.column = np.full(256, len(known), np.uint8)
        self.column[known] = np.arange(len(known))
        self.column[_FILL[0]] = width - 1
        sizes = np.fromiter(map(len, steps), np.int64, len(steps))
        row = np.repeat(np.arange(len(steps)), sizes)
        letter = self.column[np.fromiter(chain.from_iterable(steps), np.int64, sizes.sum())]
        after = np.fromiter(chain.from_iterable(s.values() for s in steps), np.int64, sizes.sum()) * width * 2
        table = np.ones((len(steps), width), np.int64 if len(steps) * width >= 1 << 30 else np.int32)
        table[:, letter[row == 0]] += after[row == 0].astype(table.dtype)
        table[row[row > 0], letter[row > 0]] = after[row > 0]
        table[:, -1] = np.arange(len(steps)) * width * 2
        self.table = table.ravel()

    def __call__(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases of each column of ``stretches``, which hold bytes."""
        state, count = np.zeros((2, stretches.shape[1]), self.table.dtype)
        for letters in stretches:
            step = self.table[state + self.column[letters]]
            count += step & 1
            state = step >> 1
        return count


class LanguageModel:
    def __init__(self, references: dict[str, list[bytes]]):
        self.names = sorted(name for name, texts in references.items() if any(texts))
        self.counters = [PhraseCounter(SuffixAutomaton(references[name])) for name in self.names]
        self.weights = [math.log2(2 + sum(map(len, references[name]))) for name in self.names]

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Weighted phrases of each text (none empty) in each language."""
        pieces = [-(-len(t) // STRETCH) for t in texts]
        filled = b"".join(t.ljust(n * STRETCH, _FILL) for t, n in zip(texts, pieces))
        stretches = np.ascontiguousarray(np.frombuffer(filled, np.uint8).reshape(-1, STRETCH).T)
        starts = np.cumsum([0, *pieces[:-1]])
        return np.stack([np.add.reduceat(count(stretches), starts, dtype=np.int64) * weight
                         for count, weight in zip(self.counters, self.weights)], axis=1)

    def predict(self, texts: Iterable[str | None]) -> tuple[list[str], list[float]]:
        """Languages, and by what share the cost of each lies below the next best."""
        names, scores, waiting, size = [], [], [], 0

        def settle() -> None:
            if waiting:
                costs = self.costs([text for _, text in waiting])
                best = costs.argmin(axis=1)
                ordered = np.sort(costs, axis=1)
                share = 1 - ordered[:, 0] / ordered[:, 1] if len(self.names) > 1 else np.ones(len(best))
                for (place, _), language, score in zip(waiting, best, share.tolist()):
                    names[place], scores[place] = self.names[language], score
                waiting.clear()

        for text in texts:
            names.append(UNDETERMINED)
            scores.append(0.0)
            if self.names and (own := running_text(text)):
                waiting.append((len(names) - 1, own))
                size += len(own)
                if size >= AT_ONCE:
                    settle()
                    size = 0
        settle()
        return names, scores


def learn(labelled: DataFrame) -> dict[str, list[bytes]]:
    """Running text per language from ``(doc_id, text, lang)`` rows.

    Takes whole documents with a letter, those of lowest hash, until SAMPLE_DOCUMENTS or
    REFERENCE_BYTES are reached, so what reaches Spark's driver is bounded for each language.  Texts of over a
    tenth of that size come last; where a language has none that fits, the start of one is taken.  A label whose
    documents have no letters is no language to tell from others and is left out.
    """
    rows = labelled.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}")).select(
        "lang", row_key("doc_id", "text").alias("key"), "text")
    order = Window.partitionBy("lang").orderBy(F.col("size") > REFERENCE_BYTES // 10, "key")
    chosen = (
        rows.select("lang", "key", F.octet_length("text").alias("size"))
        .withColumn("n", F.row_number().over(order)).filter(F.col("n") <= SAMPLE_DOCUMENTS)
        .withColumn("total", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .filter((F.col("n") == 1) | (F.col("total") <= REFERENCE_BYTES)).select("lang", "key").distinct()
    )
    texts = rows.join(F.broadcast(chosen), ["lang", "key"]).dropDuplicates(["lang", "key"])
    found: dict[str, list[bytes]] = {}
    for row in sorted(texts.select("lang", "key", F.left("text", F.lit(REFERENCE_BYTES)).alias("text")).collect()):
        found.setdefault(row.lang, []).append(running_text(row.text))
    return found


def language_of(references: dict[str, list[bytes]], text_column: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1); ``und`` and 0 for null and texts without a letter."""
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = LanguageModel(references)
        for batch in batches:
            names, scores = model.predict(text.as_py() for text in batch)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "struct<lang string, score double>")(text_column)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the labelled ones."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    references = learn(docs.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language_of(references).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")
