"""Quality rules for documents: rules on one text, and lines that a host repeats.

Text rules count words, symbols, repeated lines and repeated three-word
windows.  Then every line is hashed in normalised form (lower case, single
spaces) and its documents are counted per host.  Lines that too many documents
of a host carry are its boilerplate; a document that is mostly boilerplate is
rejected, and the others lose those lines.

Copies of one document also share their lines, which says nothing about the
host.  So equal texts count once, and near copies count once wherever it matters:
documents that would be rejected for their lines are first grouped by near-duplicate
detection, and their lines counted anew.  Removing copies is left to deduplication.
"""

from __future__ import annotations

from collections import Counter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import SPACES, documents, per_text, row_key, stored
from pricelens.llm.near_duplicates import FEW_KEYS, group_near_duplicates

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: A line may stand in this many documents of a host, plus this percentage of its distinct texts.
LINE_DOCUMENTS, LINE_PERCENT = 5, 1
#: Percentage of its words that a document has to keep once boilerplate is removed.
MIN_KEPT_PERCENT = 50

_RESULT = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
           "lines array<struct<line: bigint, words: bigint>>")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more, each word counted once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def line_hash(words: list[bytes]) -> int:
    """Signed 64-bit hash of a line's words in lower case with single spaces."""
    h = xxhash.xxh3_64_intdigest(b" ".join(words).lower())
    return h - (1 << 64) if h >> 63 else h


def text_figures(text: str | None) -> tuple:
    raw = (text or "").encode()
    words = raw.split()
    bare = raw.translate(None, SPACES)
    seen: set[bytes] = set()
    repeats = 0
    lines: Counter = Counter()
    for line in raw.split(b"\n"):
        if own := line.split():
            repeats += line in seen
            seen.add(line)
            lines[line_hash(own)] += len(own)
    return (len(words), len(bare.decode()), len(raw) - len(raw.translate(None, SYMBOLS)), repeats,
            repeated_words(words), [{"line": h, "words": n} for h, n in lines.items()])


def line_counts(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``(key, line, words)`` of the boilerplate in each text of ``texts``, the distinct texts of each host.

    ``docs`` has ``key`` and ``text`` of all of them.
    """
    limits = texts.groupBy("host").agg((100 * LINE_DOCUMENTS + LINE_PERCENT * F.count(F.lit(1))).alias("limit"))
    lines = texts.select("key", "n_words", "host", F.inline("lines"))
    frequent = (
        lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")).filter(F.col("documents") > LINE_DOCUMENTS)
        .join(limits, "host").filter("100 * documents > limit")
    )
    found = stored(lines.join(frequent, ["host", "line"]), "frequent-lines")

    depleted = found.groupBy("key").agg(F.sum("words").alias("lost"), F.first("n_words").alias("n_words")).filter(
        100 * (F.col("n_words") - F.col("lost")) < MIN_KEPT_PERCENT * F.col("n_words")).select("key")
    depleted = stored(depleted, "depleted-texts")
    if not (size := depleted.count()):
        return found.select("key", "line", "words")
    few = size <= FEW_KEYS
    suspects = stored(docs.join(F.broadcast(depleted) if few else depleted, "key").dropDuplicates(["key"]), "depleted-documents")
    copies = group_near_duplicates(suspects, id_column="key").select(F.col("doc_id").alias("key"), "group")
    repeated = found.join(copies, "key").groupBy("host", "line").agg(
        (F.count(F.lit(1)) - F.count_distinct("group")).alias("repeated"))
    return (
        found.join(repeated, ["host", "line"], "left")
        .filter(100 * (F.col("documents") - F.coalesce("repeated", F.lit(0))) > F.col("limit")).select("key", "line", "words")
    )


def assess(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           host_column: str = "source") -> DataFrame:
    """One row per document: id, host, ``key`` (of host and text), the text figures, ``base_failed``,
    ``boilerplate`` (hashes of its lines to remove), ``kept_words`` and ``kept``.

    Null texts count as empty and fail.  Documents without a host form one
    host.  Repeated rows are judged alike.  Other columns are ignored.
    """
    key = row_key(host_column, text_column).alias("key")
    figures = stored(docs.select(
        F.col(id_column).alias("doc_id"), F.col(host_column).alias("host"), key,
        per_text(lambda: text_figures, f"struct<{_RESULT}>", text_column).alias("f"),
    ).select("doc_id", "host", "key", "f.*"), "quality-figures")
    # A struct with a null in it joins like any other value.
    texts = figures.filter("n_words > 0").select("key", "n_words", F.struct("host").alias("host"), "lines").dropDuplicates(["key"])
    removed = line_counts(texts, docs.select(key, F.col(text_column).alias("text"))).groupBy("key").agg(
        F.sum("words").alias("lost"), F.collect_list("line").alias("boilerplate"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        figures.drop("lines").join(removed, "key", "left")
        .withColumn("kept_words", F.col("n_words") - F.coalesce("lost", F.lit(0)))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (100 * F.col("kept_words") >= MIN_KEPT_PERCENT * F.col("n_words")))
        .drop("lost")
    )


def without_lines(text: str | None, hashes: list[int] | None) -> str | None:
    """The text without the lines of these hashes; None if there is nothing to change."""
    if text is None or not hashes:
        return None
    drop = set(hashes)
    kept = [line for line in text.encode().split(b"\n") if not (own := line.split()) or line_hash(own) not in drop]
    return b"\n".join(kept).decode()


def keep_good(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
              host_column: str = "source") -> DataFrame:
    """The documents that pass, without their host's boilerplate lines; columns stay as they are."""
    verdicts = (
        assess(docs, id_column, text_column, host_column)
        .filter(~F.col("kept") | F.col("boilerplate").isNotNull())
        .groupBy("key").agg(F.first("kept").alias("kept"), F.first("boilerplate").alias("boilerplate"))
    )
    # The document travels as one struct, so its columns can't clash with those of the verdict.
    judged = docs.select(F.struct(*docs.columns).alias("document"), row_key(host_column, text_column).alias("key")).join(
        verdicts, "key", "left").filter(F.coalesce("kept", F.lit(True)))
    text = F.col("document")[text_column]
    shorter = per_text(lambda: without_lines, "string", F.when(F.col("boilerplate").isNotNull(), text), "boilerplate")
    return judged.select(*[(F.coalesce(shorter, text) if c == text_column else F.col("document")[c]).alias(c) for c in docs.columns])


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are fit for training, and the figures behind each verdict."""
    return assess(documents(spark, data_dir, "doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "kept_words")
