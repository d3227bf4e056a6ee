"""Personal data and secrets against plain scans of the whole text.  All data here is made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from pricelens.llm import credentials, private_data


def matches(kind, pattern, text, valid=lambda m: True):
    return [(kind, *m.span()) for m in re.finditer(pattern, text) if valid(m)]


def digits(m):
    return re.sub("[^0-9]", "", m[0])


def all_private(text):
    return (matches("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)
            + matches("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text, lambda m: all(int(p) <= 255 for p in m[0].split(".")))
            + matches("card", r"[0-9]([\x20-]?[0-9])+", text, lambda m: 14 <= len(digits(m)) <= 19 and private_data.luhn(digits(m)))
            + matches("phone", r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 10 <= len(digits(m)) <= 15))


def all_secrets(text):
    assign = r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return (matches("assign", assign, text, lambda m: len(m[2]) >= 8)
            + matches("access", "AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 16)
            + matches("hex", "[0-9a-f]+", text, lambda m: len(m[0]) >= 32))


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rng = random.Random(3)
    parts = ["1", "25", "255.", "256", ".", "@", "a.b", "-", " ", "+1", "(020)", "4111 1111 1111 1111", "4111111111111111",
             "x@y.z", "://u:p@h.de", "é", "\n", "password = ", "token:", "Secret='", "AKIA", "ABCDEFGH12345678", "0a" * 9, "api_key"]
    own = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)]
    return own + [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]


def test_anchors_find_what_a_full_scan_finds(texts):
    find = private_data.finder()
    for text in texts:
        assert sorted(s for s in find(text) if s[0] in private_data.BASE_KINDS) == sorted(all_private(text)), text[:90]


def test_long_runs_take_time_in_proportion():
    # Runs of a million characters: with repeated readings each would take many minutes.
    run = 1_000_000
    find = private_data.finder()
    assert find("1" * run + ".2.3 10.0.0.1") == [("ip", run + 5, run + 13)]
    assert find("a@" + "b" * run + " c@d.e") == [("email", run + 3, run + 8)]
    assert find("a" * run + "@b.c") == [("email", 0, run + 4)]
    assert find("+1" + " " * run + "x") == []
    assert find("a@" * (run // 2)) == []


def test_accounts_and_logins():
    find = private_data.finder()
    assert find("IBAN: DE89 3704 0044 0532 0130 00, thanks") == [("iban", 6, 33)]
    assert find("IBAN: DE89 3704 0044 0532 0130 01, thanks") == []
    assert ("login", 6, 13) in find("ftp://ann:pwd@files.example.org/x")


@pytest.mark.parametrize(("before", "number", "after"), [
    ("IBAN-Nr.: ", "DE89 3704 0044 0532 0130 00", "."), ("Account No. ", "DE89370400440532013000", ""),
    ("IBAN:\n", "DE89 3704 0044 0532 0130 00", "\n"), ("IBAN: ", "AT61 1904 3002 3457 3201", " BIC: X"),
    ("IBAN (Spain) - ", "ES91 2100 0418 4502 0005 1332", " EUR"), ("Konto: XX12 ABCD ", "BE68 5390 0754 7034", " VAT"),
    ("IBAN ", "NO93 8601 1117 947", " NOK")])
def test_accounts_after_punctuation_and_before_words(before, number, after):
    spans = private_data.finder()(before + number + after)
    assert [s for s in spans if s[0] == "iban"] == [("iban", len(before), len(before + number))]


def test_masking():
    find = private_data.finder()
    text = "Write to ann@example.org or +1 (017) 555-7713."
    assert private_data.masked(text, find(text)) == "Write to [EMAIL] or [PHONE]."
    assert private_data.masked("nothing here", []) == "nothing here"


def test_pattern_secrets(texts):
    for text in texts:
        assert sorted(credentials.base_spans(text)) == sorted(all_secrets(text)), text[:90]


def test_network_learns_random_tokens():
    rng = random.Random(1)

    def sample(n):
        secret = [("x = " + "".join(rng.choices("0123456789abcdefghijklmnopqrstuvwxyz", k=32)), True) for _ in range(n)]
        return secret + [("x = " + "-".join(rng.choices(["part", "item", "file", "page"], k=6)) + "-1", False) for _ in range(n)]

    def windows(rows):
        return np.stack([credentials.window(t, 4, len(t)) for t, _ in rows]), np.array([s for _, s in rows])

    network = credentials.train(*windows(sample(300)))
    codes, truth = windows(sample(300))
    found = network.probabilities(codes) >= network.threshold
    assert found[truth].mean() > 0.95 and found[~truth].mean() < 0.05
    assert credentials.train(codes[:5], truth[:5]) is None


def test_network_learns_from_all_texts(spark, monkeypatch):
    """More texts than one part holds; each has a made-up secret and a plain token of its own."""
    monkeypatch.setattr(credentials, "PART", 2000)
    rng = random.Random(5)
    texts = [f"token = {''.join(rng.choices('0123456789abcdefghijklmnopqrstuvwxyz', k=32))} and "
             + "-".join(rng.choices(["part", "item", "file", "page"], k=6)) + f"-{i}" for i in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    expected = {w for t in texts for w in credentials.labelled_windows(t)}
    read = credentials.all_windows(docs).collect()
    assert {(bytes(r.codes), r.secret) for r in read} == expected and len(read) == len(expected) == 2 * len(texts)
    network = credentials.learn(docs)
    held = [r for r in read if r.held]
    found = network.probabilities(credentials.as_codes([r.codes for r in held])) >= network.threshold
    truth = np.array([r.secret for r in held])
    assert found[truth].mean() >= 0.99 and found[~truth].mean() < 0.05


def test_threshold_keeps_the_asked_recall():
    rng = random.Random(2)
    plain, random_token = "part-item-file-page-part-1", "0123456789abcdefghijklmnopqrstuvwxyz"
    rows = [("".join(rng.choices(random_token, k=26)), True) for _ in range(360)] + [(plain, True)] * 40 + [(plain, False)] * 400
    codes, truth = np.stack([credentials.window(t, 0, len(t)) for t, _ in rows]), np.array([s for _, s in rows])
    network = credentials.train(codes, truth)
    assert (network.probabilities(codes) >= network.threshold)[truth].mean() >= 0.99


def test_secrets_late_in_a_candidate_are_read():
    class Finder:
        threshold = 0.5

        def probabilities(self, codes):
            inside = slice(credentials.BEFORE, credentials.BEFORE + credentials.INSIDE)
            return np.array([float(b"Xy7" * 6 in row[inside].tobytes()) for row in codes])

    scan = credentials.scanner(Finder())
    for lead in range(0, 200, 7):
        text = "see plain-words-of-page-1 and " + "a/" * lead + "Xy7" * 6 + " or other-words-of-page-2"
        assert scan(text)[-1] == f"likely:30:{48 + 2 * lead}"


def test_secrets_beside_findings_and_long_logs():
    class All:
        threshold = 0.5

        def probabilities(self, codes):
            return np.ones(len(codes))

    scan = credentials.scanner(All())
    key, token = "AKIA" + "Q7" * 8, "aB3" * 13  # made up
    assert scan(f"{key}/{token}")[-1] == "access:0:20,likely:20:60"
    assert scan(f"{token}-{key}")[-1] == "likely:0:40,access:40:60"
    log = f"{key} {token}\n" * 60_000  # with every candidate held against every finding, this takes an hour
    assert scan(log)[1] == 60_000 and scan(log)[-1].count("likely") == 60_000
    assert len(credentials.labelled_windows(log)) == 2 * 60_000


def test_odd_rows(odd_docs, no_docs):
    assert credentials.learn(no_docs) is None
    for scan in (private_data.scan_texts, lambda d: credentials.scan_texts(d, credentials.learn(d))):
        rows = scan(odd_docs).collect()
        assert len(rows) == odd_docs.count() and rows[0].spans == "" and scan(no_docs).count() == 0
    masked = private_data.mask_texts(odd_docs)
    assert masked.columns == odd_docs.columns
    assert sorted(map(str, masked.collect())) == sorted(map(str, odd_docs.collect()))
