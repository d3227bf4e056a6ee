"""The quality classifier on held-out documents and odd rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from pricelens.llm import text_quality


def test_tokens_are_hashed_alike_wherever_they_stand():
    def hashes(text):
        return text_quality.token_hashes(text.encode()).tolist()

    the, cat = hashes("the cat")
    assert hashes("  The\tCAT") == [the, cat] and hashes("cat the") == [cat, the]
    assert hashes("cat!!") == [cat, *hashes("!!")] and hashes("") == hashes(" \n") == []
    assert len(set(hashes("act cat tac é è 漢字 !! !?"))) == 8


def test_long_texts_are_read_whole(monkeypatch):
    rng = random.Random(1)
    text = " ".join("".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(3000))
    whole = text_quality.slots(text)
    monkeypatch.setattr(text_quality, "BLOCK", 100)
    assert text_quality.slots(text).tolist() == whole.tolist()
    assert text_quality.slots("x" * 5000).size == 2


def test_updates_match_their_formula():
    """Two updates of one slot and the bias, worked out term by term."""
    learner, slot, bias = text_quality.Learner(), 5, text_quality.SLOTS - 1
    sums, squares = {slot: 0.0, bias: 0.0}, {slot: 0.0, bias: 0.0}

    def weight(i):
        held = 0 if i == bias else text_quality.L1
        if abs(sums[i]) <= held:
            return 0.0
        rate = (text_quality.BETA + squares[i] ** 0.5) / text_quality.ALPHA + text_quality.L2
        return -(sums[i] - np.sign(sums[i]) * held) / rate

    for label in (1, 0, 1):
        learner.see(np.array([slot, bias]), label)
        own = {i: weight(i) for i in sums}
        gradient = 1 / (1 + np.exp(-sum(own.values()))) - label
        for i in sums:
            sums[i] += gradient - ((squares[i] + gradient**2) ** 0.5 - squares[i] ** 0.5) / text_quality.ALPHA * own[i]
            squares[i] += gradient**2
    assert np.allclose(learner.weights()[[slot, bias]], [weight(slot), weight(bias)]) and weight(slot) != 0


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    rows = text_quality.quality_scores(spark, folder).join(labels, "doc_id").filter("held_out and quality is not null").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    assert (good[:, None] > bad).mean() >= 0.98
    assert (rows.predicted == rows.quality).mean() >= 0.95


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1), (5, 1), (7, 0), (0, 0), (1, None), (2, 3), (None, 1), (99, 1)], "doc_id bigint, label int")
    weights = text_quality.learn(odd_docs, labels)
    scores = odd_docs.select("doc_id", text_quality.quality_of(weights).alias("score"))
    assert scores.count() == odd_docs.count() and scores.filter("score between 0 and 1").count() == odd_docs.count()
    first = {r.doc_id: r.score for r in scores.filter(F.col("doc_id").isin(0, 1, 2)).collect()}
    assert first[0] == first[1] == first[2]
    nothing = text_quality.learn(no_docs, labels)
    assert not nothing.any()
    assert no_docs.select(text_quality.quality_of(nothing)).count() == 0
