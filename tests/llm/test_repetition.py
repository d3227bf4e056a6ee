"""Runs of words against a search of every period."""

import hashlib
import random

from pricelens.llm import repetition


def brute_force(words):
    found, n = set(), len(words)
    for period in range(1, n // 3 + 1):
        equal = [words[i] == words[i + period] for i in range(n - period)] + [False]
        start = 0
        for i, same in enumerate(equal):
            if not same:
                length = i - start + period
                own = words[start:start + length]
                if length >= max(24, 3 * period) and not any(
                        own[p:] == own[:-p] for p in range(1, period)):
                    found.add((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def passages(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        own = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 20]))]
        words += (own * 60)[:rng.randint(1, 60)]
        words += [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 12))]
    return words


def test_runs_match_every_period():
    rng, total = random.Random(2), 0
    for _ in range(400):
        words = passages(rng)
        expected = brute_force(words)
        assert repetition.runs(words) == expected, words
        total += len(expected)
    assert total > 300


def test_shortest_runs_and_their_neighbours():
    assert repetition.runs([b"x"] * 23) == [] and repetition.runs([b"x"] * 24) == [(0, 24, 1)]
    period = [str(i).encode() for i in range(9)]
    assert repetition.runs(period * 3) == [(0, 27, 9)] and repetition.runs((period * 3)[:-1]) == []
    assert repetition.runs([b"8"] + period * 3 + [b"0", b"z"]) == [(0, 29, 9)]


def test_documents(spark, odd_docs, no_docs):
    chorus = "la la li " * 10
    docs = spark.createDataFrame([(1, f"intro\n{chorus} {'x ' * 30}end", 7), (2, "nothing here", 7), (3, None, 7)],
                                 "doc_id bigint, text string, start int")
    one, two, three = sorted(repetition.periodic_runs(docs).collect())
    assert one[:6] == (1, 2, 31, 30, 1, 30_000)
    assert one.runs_sha256 == hashlib.sha256(b"1,30,3\n31,30,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"intro la la li x end").hexdigest()
    assert two[:6] == (2, 0, None, None, None, None) and two.runs_sha256 == three.collapsed_sha256 == hashlib.sha256().hexdigest()
    assert two.collapsed_sha256 == hashlib.sha256(b"nothing here").hexdigest()
    assert repetition.periodic_runs(odd_docs).count() == odd_docs.count()
    assert repetition.periodic_runs(no_docs).count() == 0


def test_of_equally_strong_runs_the_first_counts():
    a, b = ["a b c"] * 12, ["d e f"] * 12
    found, strongest, collapsed = repetition.read(" ".join([*a, "-", *b]))
    assert len(found) == 2 and strongest == (0, 36, 3) and collapsed == "a b c - d e f"
