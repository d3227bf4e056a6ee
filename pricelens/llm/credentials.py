"""Secrets in texts: fixed patterns, and a small network for what they miss.

Patterns find assignments to password-like names (``assign``), access keys
(``access``) and long hexadecimal strings (``hex``).  Other long tokens with
digits are candidates.  A convolutional network reads the characters of each
candidate and around it, a long one in overlapping windows, and says how likely
it holds a secret; those that reach its threshold become spans of kind ``likely``.

The network learns from the pattern findings of all documents.  Their windows are
dealt into parts of bounded size; each part trains a copy of the network, and the mean of
the copies starts the next round.  On windows it hasn't seen, its output is calibrated to
probabilities and the threshold set as high as the asked recall allows.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, per_text, span_digest, span_text, stored

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "likely")

_ASSIGN = re.compile(
    r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: Characters of the shortest candidate.
SHORTEST = 16
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST},}}")
_DIGIT = re.compile(r"[0-9]")

#: Characters read before a stretch of a candidate, of the stretch itself, and after it.
BEFORE, INSIDE, AFTER = 24, 40, 8
#: Characters from one stretch of a candidate to the next.
STEP = INSIDE // 2
WIDTH = BEFORE + INSIDE + AFTER
RECALL = 0.99
#: Windows that train one copy of the network, how often the copies are averaged, and their passes in between.
PART, ROUNDS, PASSES = 4096, 10, 6
#: Outputs of the network are counted in steps of 1/64, up to this size.
STEPS, LARGEST = 64, 60

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    spans: list[Span] = []
    folded = text.lower()
    if any(name in folded for name in _ASSIGN_NAMES):
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


class Covered:
    """The characters that spans cover, as stretches that don't touch."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for _, start, end in sorted(spans, key=lambda s: s[1:]):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def within(self, start: int, end: int) -> list[tuple[int, int]]:
        """The stretches that reach into a span."""
        found = slice(bisect_right(self.ends, start), bisect_left(self.starts, end))
        return list(zip(self.starts[found], self.ends[found]))

    def gaps(self, start: int, end: int) -> list[tuple[int, int]]:
        """What is left of a span."""
        near = self.within(start, end)
        return list(zip([start, *(b for _, b in near)], [*(a for a, _ in near), end]))


def candidates(text: str, covered: Covered) -> list[tuple[int, int]]:
    """Long tokens with a digit, or what is left of them beside ``covered``."""
    return [(start, end) for m in _CANDIDATE.finditer(text) for start, end in covered.gaps(*m.span())
            if end - start >= SHORTEST and _DIGIT.search(text, start, end)]


def stretches(start: int, end: int) -> range:
    """Where the windows over a candidate begin; the last one reaches its end."""
    return range(start, max(start + 1, end - INSIDE + STEP), STEP)


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character codes around a stretch of a candidate, which always begins at the same place; 0 where there is none."""
    codes = np.zeros(WIDTH, np.uint8)
    for at, part in ((BEFORE - min(start, BEFORE), text[max(0, start - BEFORE):start]),
                     (BEFORE, text[start:min(end, start + INSIDE)]), (BEFORE + INSIDE, text[end:end + AFTER])):
        codes[at:at + len(part)] = [min(ord(c), 127) for c in part]
    return codes


@dataclass
class Network:
    """Character vectors, one convolution, the maximum in each zone, and a logistic output."""

    letters: np.ndarray  # code, channel
    filters: np.ndarray  # place and channel, filter
    output: np.ndarray  # zone and filter, and a constant
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    SPAN = 5
    BLOCK = 1024
    ZONES = ((0, BEFORE), (BEFORE, BEFORE + INSIDE), (BEFORE + INSIDE, WIDTH - SPAN + 1))

    @classmethod
    def fresh(cls, rng: np.random.Generator, channels: int = 8, filters: int = 16) -> Network:
        return cls(rng.normal(0, 0.5, (128, channels)), rng.normal(0, 0.2, (cls.SPAN * channels, filters)),
                   np.zeros(len(cls.ZONES) * filters + 1))

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        around = np.lib.stride_tricks.sliding_window_view(codes, self.SPAN, axis=1)
        parts = self.letters @ self.filters.reshape(self.SPAN, self.letters.shape[1], -1)  # what a code adds at each place
        values = sum(part[around[:, :, i]] for i, part in enumerate(parts))
        places = np.stack([start + values[:, start:end].argmax(axis=1) for start, end in self.ZONES], axis=1)
        most = np.take_along_axis(values, places, axis=1)
        features = np.concatenate([np.maximum(most, 0).reshape(len(codes), -1), np.ones((len(codes), 1))], axis=1)
        return around, places, features

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """In blocks, since a long text can hold any number of candidates."""
        blocks = [codes[i:i + self.BLOCK] for i in range(0, len(codes), self.BLOCK)]
        return np.concatenate([self._forward(block)[2] @ self.output for block in blocks])

    def chances(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.shift, -30, 30)))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        return self.chances(self.logits(codes))

    def step(self, codes: np.ndarray, truth: np.ndarray, weights: np.ndarray, rate: float) -> None:
        """One step of gradient descent on the logistic loss."""
        around, places, features = self._forward(codes)
        error = weights * (1 / (1 + np.exp(-np.clip(features @ self.output, -30, 30))) - truth) / len(codes)
        back = (error[:, None] * self.output[:-1] * (features[:, :-1] > 0)).reshape(-1, self.filters.shape[1], 1)
        rows = np.arange(len(codes))[:, None, None]
        chosen = around[rows, places].reshape(*back.shape[:2], self.SPAN)  # row and zone, filter, place
        letters = (back * self.filters.T).reshape(-1, self.letters.shape[1])
        self.output -= rate * features.T @ error
        self.filters -= rate * (back * self.letters[chosen].reshape(*back.shape[:2], -1)).sum(axis=0).T
        for channel, gradient in enumerate(letters.T):
            self.letters[:, channel] -= rate * np.bincount(chosen.ravel(), gradient, len(self.letters))

    def fit(self, codes: np.ndarray, truth: np.ndarray, share: float, passes: int, rng: np.random.Generator) -> None:
        """Gradient descent in small batches; ``share`` is that of secrets, and both kinds count alike."""
        weights = np.where(truth > 0, 1 / (2 * share), 1 / (2 * (1 - share)))
        for _ in range(passes):
            for part in np.array_split(rng.permutation(len(codes)), max(1, len(codes) // 64)):
                self.step(codes[part], truth[part], weights[part], 0.5)

    def calibrate(self, logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, recall: float) -> None:
        """Logistic regression of the truth on the output, and the threshold; each row stands for ``counts`` windows."""
        shares = counts / counts.sum()
        for _ in range(500):
            error = shares * (self.chances(logits) - truth)
            self.slope = max(0.01, self.slope - 0.05 * float((error * logits).sum()))
            self.shift -= 0.05 * float(error.sum())
        order = np.argsort(logits)
        order = order[truth[order] > 0]
        upto = np.cumsum(counts[order])
        lowest = logits[order[np.searchsorted(upto, int((1 - recall) * upto[-1]), side="right")]]
        self.threshold = float(self.chances(lowest))

    def weights(self) -> np.ndarray:
        return np.concatenate([self.letters.ravel(), self.filters.ravel(), self.output])

    def with_weights(self, weights: np.ndarray) -> Network:
        letters, filters, output = np.split(weights, np.cumsum([self.letters.size, self.filters.size]))
        return Network(letters.reshape(self.letters.shape), filters.reshape(self.filters.shape), output)


def train(codes: np.ndarray, truth: np.ndarray, recall: float = RECALL, rounds: int = 60,
          seed: int = 0) -> Network | None:
    """A calibrated network from candidate windows and whether each is a secret; None without both kinds."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(truth))
    codes, truth = codes[order], truth[order].astype(float)
    held = np.arange(len(truth)) % 4 == 0
    if min(truth[held].sum(), (1 - truth[held]).sum(), truth[~held].sum(), (1 - truth[~held]).sum()) < 1:
        return None
    network = Network.fresh(rng)
    network.fit(codes[~held], truth[~held], truth[~held].mean(), rounds, rng)
    network.calibrate(network.logits(codes[held]), truth[held], np.ones(held.sum()), recall)
    return network


def labelled_windows(text: str | None) -> list[tuple[bytes, bool]]:
    """Candidate windows of a text; those with a good part of a pattern finding are secrets.

    Windows with less of it are left out, as the next one shows more.  Every
    second secret hides what stands before it, so that the network also learns how
    secrets look themselves.  Long plain words are further counterexamples.
    """
    text = text or ""
    covered, out = Covered(base_spans(text)), []
    for i, (start, end) in enumerate(m.span() for m in _CANDIDATE.finditer(text)):
        for at in stretches(start, end):
            near = [(max(a, start), min(b, end)) for a, b in covered.within(at, min(end, at + INSIDE))]
            shown = [(min(b, at + INSIDE) - max(a, at), b - a) for a, b in near]
            secret = any(part >= min(whole, STEP) for part, whole in shown)
            if not secret and any(part > 0 for part, _ in shown):
                continue
            codes = window(text, at, end)
            if secret and (at + i) % 2:
                codes[:BEFORE] = 0
            out.append((codes.tobytes(), secret))
    return out


def all_windows(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``(codes, secret, held)``: the different labelled windows of all texts; a quarter is held back from training."""
    windows = per_text(lambda: labelled_windows, "array<struct<codes binary, secret boolean>>", text_column)
    return docs.select(F.explode(windows).alias("w")).select("w.*").distinct().withColumn(
        "held", F.pmod(F.xxhash64("codes", F.lit("held")), F.lit(4)) == 0)


def as_codes(windows: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)


def _fitter(start: Network, share: float, seed: tuple[int, int]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        """The weights of a copy of the network after some passes over one part."""
        rows = rows.sort_values(["codes", "secret"])
        own = start.with_weights(start.weights())
        own.fit(as_codes(rows["codes"]), rows["secret"].to_numpy(float), share, PASSES,
                np.random.default_rng([*seed, int(rows["part"].iloc[0])]))
        return pd.DataFrame({"place": np.arange(len(own.weights())), "weight": own.weights()})

    return fitted


def learn(docs: DataFrame, text_column: str = "text", recall: float = RECALL, seed: int = 0) -> Network | None:
    """A calibrated network from the labelled windows of all texts; None without both kinds.

    Only its weights and counts of its outputs reach Spark's driver.  The same texts give the same network.
    """
    windows = stored(all_windows(docs, text_column), "secret-windows")
    sizes = {(r["held"], r["secret"]): r["count"] for r in windows.groupBy("held", "secret").count().collect()}
    if len(sizes) < 4:
        return None
    size = sizes[False, True] + sizes[False, False]
    share = sizes[False, True] / size
    parts = -(-size // PART)
    # A given number of partitions is kept: parts are small, but training them takes time.
    shown = windows.filter("not held").withColumn("part", F.pmod(F.xxhash64("codes"), F.lit(parts))).repartition(parts, "part")
    network = Network.fresh(np.random.default_rng(seed))

    for turn in range(ROUNDS):
        # Decimals add up to the same mean in any order.
        copies = shown.groupBy("part").applyInPandas(_fitter(network, share, (seed, turn)), "place int, weight double")
        mean = copies.groupBy("place").agg(
            F.avg(F.col("weight").cast("decimal(24,14)")).cast("double").alias("weight"))
        network = network.with_weights(np.array([r["weight"] for r in sorted(mean.collect())]))

    def outputs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for codes in batches:
            logits = np.clip(network.logits(as_codes(codes)), -LARGEST, LARGEST)
            yield pd.Series(np.floor(logits * STEPS).astype(int))

    counted = windows.filter("held").select("secret", F.pandas_udf(outputs, "int")("codes").alias("output")).groupBy(
        "output", "secret").count().orderBy("output", "secret").toPandas()
    network.calibrate(counted["output"].to_numpy(float) / STEPS, counted["secret"].to_numpy(float),
                      counted["count"].to_numpy(float), recall)
    return network


def scanner(network: Network | None) -> Callable[[str | None], tuple]:
    def scan(text: str | None) -> tuple:
        text = text or ""
        base = base_spans(text)
        spans = list(base)
        if network and (found := candidates(text, Covered(base))):
            places = [(at, end) for start, end in found for at in stretches(start, end)]
            first = np.cumsum([0] + [len(stretches(*span)) for span in found[:-1]])
            chances = np.maximum.reduceat(network.probabilities(np.stack([window(text, *p) for p in places])), first)
            spans += [("likely", start, end) for (start, end), chance in zip(found, chances)
                      if chance >= network.threshold]
        counts = [sum(s[0] == kind for s in base) for kind in BASE_KINDS]
        return (*counts, span_text(base, KINDS), span_text(spans, KINDS))

    return scan


def scan_texts(docs: DataFrame, network: Network | None, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """One row per document: its id, a count per pattern kind, and ``base`` and ``spans`` as
    ``kind:start:end,...``.  Null and empty texts have none; other columns are ignored."""
    counts = ", ".join(f"n_{kind} bigint" for kind in BASE_KINDS)
    return docs.select(
        F.col(id_column).alias("doc_id"),
        per_text(lambda: scanner(network), f"struct<{counts}, base string, spans string>", text_column).alias("s"),
    ).select("doc_id", "s.*")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return scan_texts(docs, learn(docs)).select(
        "doc_id", *[f"n_{kind}" for kind in BASE_KINDS], span_digest(F.col("base")).alias("base_sha256"), "spans")
