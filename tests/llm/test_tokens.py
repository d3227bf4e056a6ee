"""Token counts and packing against the tokenizer library."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricelens.llm import packing, token_counts
from pricelens.llm.common import vocabulary_path

ODD = ["", " ", "  a", "a  b ", "it's 'S ſ", " x y　", "a\x1cb\x85c​d", "\r\n\n x\t\ty", "१२३ ½ ²",
       "é ́a", "<|endoftext|><|endoftext|> a <|endoftext", "ΑΣ ΟΔΟΣ İ", "\U0001f468‍\U0001f469", "0" * 300]


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    rng = random.Random(5)
    letters = "ab 'st\n\t.,1é漢<|>́ "
    own = ["".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(2000)]
    return ODD + own + [r.text for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()]


def test_counts_match_the_library(texts):
    path = vocabulary_path(token_counts.VOCABULARY)
    library, count = Tokenizer.from_file(path), token_counts.counter(path)
    for text in texts:
        assert count(text) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids)), text[:90]


def test_count_of_odd_rows(odd_docs, no_docs):
    path = vocabulary_path(token_counts.VOCABULARY)
    rows = token_counts.count_tokens(odd_docs, path).collect()
    assert len(rows) == odd_docs.count()
    assert [(r.n_bytes, r.n_tokens) for r in rows[:2]] == [(0, 0), (0, 0)]
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_word_ids_match_the_library(texts):
    path = vocabulary_path(packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    for text, ids in zip(texts, packing.WordIds(path).of(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text[:90]


def test_pieces_rebuild_each_document(odd_docs, odd_rows, no_docs):
    path = vocabulary_path(packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    rows = packing.pack(odd_docs, path).collect()
    expected = sorted(tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (2,) for r in odd_rows if r[0] not in (3, 5))
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    found = []
    for doc_id, own in pieces.items():
        if doc_id not in (3, 5):  # these ids are repeated
            own.sort(key=lambda r: r.start)
            assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
            found.append(tuple(np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()))
    assert sorted(found) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    padding = 0
    for own in sequences.values():
        own.sort()
        assert [at for at, _ in own] == np.cumsum([0, *(n for _, n in own[:-1])]).tolist()
        total = sum(n for _, n in own)
        assert total <= 4096
        padding += (4096 - total) * bool(total & (total - 1))
    assert padding <= 0.02 * sum(r.length for r in rows)
    assert packing.pack(no_docs, path).count() == 0
