"""Quality rules, near duplicates, mixing and languages on small documents."""

import os
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import language, mixing, near_duplicates, quality
from tests.llm.conftest import prose


def test_text_figures():
    text = "a b c\nd #$ \na b c\n\n \n a b c\nlast é"
    words, chars, symbols, repeated_lines, repeated_words, *_ = quality.text_figures(text)
    assert (words, chars, symbols, repeated_lines) == (13, 17, 2, 1)
    assert repeated_words == 9
    assert quality.repeated_words(b"a a a a b".split()) == 4
    assert quality.text_figures(None)[:5] == (0, 0, 0, 0, 0)


def test_boilerplate_goes_and_copies_stay(spark):
    notice = "all rights reserved by the publisher of this fine page and its many friends " * 6
    rows = [(i, prose(i, 60 + 11 * i) + "\n" + notice, "site") for i in range(20)]
    rows += [(50 + i, notice + "\n" + prose(90 + i, 20 + i), "site") for i in range(12)]
    rows += [(100 + i, prose(7, 200) + "\n" + prose(200 + i, 3), "site") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    verdicts = {r.doc_id: r for r in quality.assess(docs).collect()}
    assert all(verdicts[i].kept for i in range(20) if verdicts[i].kept_words * 2 >= verdicts[i].n_words)
    assert not any(verdicts[50 + i].kept for i in range(12))
    assert all(verdicts[100 + i].kept for i in range(30))
    kept = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert kept[19] == prose(19, 60 + 11 * 19) and kept[100] == rows[32][1]
    assert set(kept) == {i for i, v in verdicts.items() if v.kept}


def test_copies_neither_make_boilerplate_nor_hide_it(spark):
    footer = "read more stories like this one in our archive"
    page, excerpt = "\n".join(prose(i, 40) for i in range(6)), "\n".join(prose(i, 40) for i in range(3))
    rows = [("copied", page)] * 30 + [("copied", excerpt)] * 30
    rows += [("varied", prose(100 + i, 60 + 10 * i) + "\n" + footer) for i in range(30)]
    rows += [("varied", prose(100, 60) + "\n" + footer)] * 600
    rows += [("edited", prose(200 + i, 60 + 10 * i) + "\n" + footer) for i in range(30)]
    rows += [("edited", f"{prose(200, 60)} edit{i}\n{prose(300, 60)}\n{footer}") for i in range(600)]
    rows += [("even", prose(400 + i, 100) + "\n" + footer) for i in range(30)]
    docs = spark.createDataFrame([(i, text, host) for i, (host, text) in enumerate(rows)],
                                 "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.text for r in quality.keep_good(docs).collect()}
    assert kept == {i: text.removesuffix("\n" + footer) for i, (_, text) in enumerate(rows)}


def plain_boilerplate(rows):
    """Words that each text has in lines of too many distinct texts of its host, where no text copies another."""
    hosts = {}
    for _, text, host in rows:
        hosts.setdefault(host, set()).add(text)
    lost = {}
    for host, texts in hosts.items():
        counts = Counter(line for text in texts for line in {" ".join(x.split()).lower() for x in text.split("\n")})
        for text in texts:
            lost[host, text] = sum(len(line.split()) for line in text.split("\n")
                                   if counts[" ".join(line.split()).lower()] > 5 + len(texts) / 100)
    return {i: lost[host, text] for i, text, host in rows}


@pytest.mark.parametrize(("pages", "template_words", "own_words"), [(200, 60, 40), (200, 180, 25), (1000, 200, 25), (40, 160, 40)])
def test_pages_made_of_boilerplate_go(spark, pages, template_words, own_words):
    template = prose(1, template_words)
    rows = [(i, f"{template}\n{prose(100 + i, own_words)}", "site") for i in range(pages)]
    rows += [(5000 + i, prose(9000 + i, 80) + ("\n" + template.upper()) * (i % 4 == 0), "site" if i % 3 else None) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(7)
    verdicts = quality.assess(docs).collect()
    expected = plain_boilerplate(rows)
    assert {r.doc_id: r.n_words - r.kept_words for r in verdicts} == expected
    assert {r.doc_id for r in verdicts if r.kept} == {i for i, text, _ in rows if 2 * expected[i] <= len(text.split())}
    assert not any(r.kept for r in verdicts if r.doc_id < 5000)


def test_columns_may_have_any_name(spark):
    names = ["key", "kept", "boilerplate", "copies", "size", "document", "group", "_key"]
    docs = spark.createDataFrame([(i, prose(i // 2, 90), "site", *range(70, 78)) for i in range(12)],
                                 "doc_id bigint, text string, source string, " + ", ".join(f"{n} int" for n in names))
    for result in (quality.keep_good(docs), near_duplicates.keep_one(docs), mixing.mix_documents(docs)):
        assert result.columns == docs.columns
        assert {tuple(r[n] for n in names) for r in result.collect()} == {tuple(range(70, 78))}


def test_quality_of_odd_rows(odd_docs, no_docs):
    verdicts = quality.assess(odd_docs)
    assert verdicts.count() == odd_docs.count() and quality.assess(no_docs).count() == 0
    kept = quality.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == verdicts.filter("kept").count()


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    group = list(range(len(rows)))
    links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            a, b = group[i], group[j]
            group = [a if g == b else g for g in group]
    lowest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), lowest[group[i]], links[i]) for i in range(len(rows)))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "One TWO"), (4, "one two three")]
    for family in range(6):
        base = prose(family, 40 + 30 * family).split()
        for copy in range(12):
            own = list(base)
            for k in range(copy // 2):
                own[(17 * k + 5 * copy) % len(own)] = f"edit{copy % 5}{k}"
            rows.append((100 * family + copy + 10, " ".join(own)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.group_near_duplicates(docs, words, percent).select("doc_id", "n_shingles", "component_id", "n_links")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, words, percent)


def test_near_duplicates_amid_common_passages_match_all_pairs(spark):
    passages = [prose(100 + i, 30).split() for i in range(3)]
    rows = []
    for i in range(90):
        own = prose(i // 3, 20 + 25 * (i % 5 == 0)).split()
        own[i % 20] = f"edit{i % 2}"
        rows.append((i, " ".join(passages[i % 2] * (i % 4 > 0) + own + passages[2])))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = near_duplicates.group_near_duplicates(docs, 2, 80).select("doc_id", "n_shingles", "component_id", "n_links")
    expected = brute_force(rows, 2, 80)
    assert sorted(map(tuple, found.collect())) == expected and 10 < sum(r[3] > 0 for r in expected) < 90


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = near_duplicates.group_near_duplicates(odd_docs)
    assert found.count() == odd_docs.count() and near_duplicates.group_near_duplicates(no_docs).count() == 0
    kept = near_duplicates.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(5) == 1 and 6 not in ids and None in ids and {0, 1, 2, 7, 8} <= set(ids)


def test_one_of_each_group_stays_though_ids_repeat(spark):
    near, other = prose(11), prose(12)
    rows = [(7, near), (7, near + " more"), (8, near), (None, near), (7, other), (None, prose(13)), (None, prose(13) + " x")]
    kept = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert [r.doc_id for r in kept if r.text.startswith(near)] == [7]
    assert [r.doc_id for r in kept if r.text == other] == [7]
    assert len(kept) == 3


def test_targets_share_what_small_sources_leave(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size bigint")
    targets = {r.source: r.target for r in mixing.source_targets(sources).collect()}
    assert targets["a"] == 30
    rest = 2510 - 30
    assert targets == pytest.approx({"a": 30, "b": rest * 2 / 6, "c": rest * 3 / 6, None: rest / 6})


def test_mix_meets_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP", 50)
    monkeypatch.setattr(mixing, "FAN_IN", 3)
    rows = [(["a", "b", "c", None][i * i % 7 % 4], i, 1 + i * 37 % 90) for i in range(1500)] + [("a", 1, 5)] * 3 + [("a", None, 0)]
    sized = spark.createDataFrame(rows, "source string, doc_id bigint, size bigint")
    mixed = mixing.mix(sized)
    taken = mixed.withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
    for r in taken.groupBy("source").agg(F.sum(F.col("taken") * F.col("rows")).alias("taken"), F.first("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 5
    assert taken.filter("taken > 3 * size or taken < 0").count() == 0
    assert taken.agg(F.sum("rows")).first()[0] == len(rows)
    again = mixing.mix(sized.repartition(5))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed.collect()))


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mixing.mix_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() > 0 and mixing.mix_documents(no_docs).count() == 0


def test_phrases_are_the_longest_matches_across_words():
    texts = [b"abab banana ", b"bandana cab "]
    count = language.PhraseCounter(language.SuffixAutomaton(texts))

    def phrases(text):
        found = 0
        while text:
            longest = max((n for n in range(1, len(text) + 1) if any(text[:n] in t for t in texts)), default=1)
            found, text = found + 1, text[longest:]
        return found

    samples = [b"a", b"x", b"abx", b"b ban", b"anandab", b"banana bandana", b"xxc abab", b"ddnx", b"nana cab cab ", b"\xc3\xa9a"]
    stretches = np.frombuffer(b"".join(s.ljust(20, b"\xff") for s in samples), np.uint8).reshape(-1, 20).T
    assert count(stretches).tolist() == [phrases(s) for s in samples]


def test_long_texts_cost_what_their_stretches_cost():
    model = language.LanguageModel({"x": [b"the house and the garden "], "y": [b"das haus und der garten "]})
    long = b"the garden and der garten " * 100
    parts = [long[i:i + language.STRETCH] for i in range(0, len(long), language.STRETCH)]
    assert np.allclose(model.costs([b"a ", long, b"das "])[1], model.costs(parts).sum(axis=0))


def test_languages_of_held_out_documents(spark, sf001, odd_docs, no_docs):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    references = language.learn(docs.filter("doc_id % 2 = 0"))
    found = docs.filter("doc_id % 2 = 1").select("lang", language.language_of(references).alias("l"))
    assert found.filter("lang = l.lang").count() >= 0.98 * found.count()
    assert found.filter("l.score < 0 or l.score > 1").count() == 0
    odd = [r.l for r in odd_docs.select(language.language_of(references).alias("l")).collect()]
    assert [x.lang for x in odd[:3]] == ["und"] * 3 and odd[3].lang in references
    assert language.learn(no_docs) == {}


def test_labels_without_letters_and_words_late_in_a_text(spark):
    rows = [(i, "1 2 3 | " * 600 + f"the house and the garden {i}", "en") for i in range(5)]
    rows += [(10 + i, f"das Haus und der Garten {i}", "de") for i in range(5)] + [(20 + i, f"{i} | 17 | 4.5", "zxx") for i in range(5)]
    references = language.learn(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert {lang: set(b"".join(texts).decode().split()) for lang, texts in references.items()} == {
        "en": {"the", "house", "and", "garden"}, "de": {"das", "haus", "und", "der", "garten"}}
    model = language.LanguageModel(references | {"und": []})
    assert model.predict(["the garden", None, "der Garten"])[0] == ["en", "und", "de"]
