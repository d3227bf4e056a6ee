"""Near-duplicate documents: a self-join on the Jaccard similarity of word shingles.

Two documents that share enough shingles also share some of their first ones in
any common order.  More precisely: if a pair reaches the threshold, its ``m``
first common shingles lie within the first ``n - ceil(threshold * n) + m`` of
each (``n`` being a document's own number).  So a longer prefix asks for more
matches, costs more and rules out more.

The join starts with short prefixes for all documents, which rule out most of them.
For the rest it counts how many documents share each shingle, estimates from that
what each length of prefix would cost, and gives every document the cheapest one.
Documents without the matches that their length asks for are out.  What is left is close
to the true groups, which are then compared exactly, in blocks of bounded size.  A group of many copies thus costs
comparisons but never a row per pair: each block returns a row per document.

Shingles are 64-bit hashes and ordered by them.  Documents with equal sets form
one class and are compared once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.common import documents, per_text, row_key, stored

#: Matches asked of the first prefix, as a share of the document's shingles.
FIRST_MATCHES = 1 / 16
#: Comparing two documents costs as much as reading so many entries of the lists of a shingle's documents.
COMPARISON = 10
#: Documents compared with each other in one piece of work.
BLOCK = 1000
#: Below this many, the keys of possible duplicates go to every task; else their texts are shuffled.
FEW_KEYS = 1_000_000
#: Words whose hashes a task remembers before it starts anew.
REMEMBERED = 2_000_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sorted arrays of distinct shingle hashes (signed 64-bit)."""

    def __init__(self, words: int):
        self.words = words
        self.known = _WordHashes()

    def __call__(self, text: str | None) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        own = (text or "").encode().lower().split()
        hashes = np.fromiter(map(self.known.__getitem__, own), np.uint64, len(own))
        width = min(self.words, len(own))
        if not width:
            return np.empty(0, np.int64)
        total = np.full(len(own) - width + 1, width, np.uint64)
        for i in range(width):
            total = mixed(total + hashes[i:len(own) - width + 1 + i])
        return np.unique(total.view(np.int64))


def _needed(n, percent: int):
    """Fewest shingles that a document of ``n`` has in common with any linked one: ceil(n * percent / 100)."""
    return -(-n * percent // 100)


def _sketcher(words: int, percent: int):
    shingles = Shingler(words)

    def sketch(text: str | None) -> tuple:
        own = shingles(text)
        n = len(own)
        prefix = own[:n - _needed(n, percent) + 1 + int(n * FIRST_MATCHES)]
        return n, xxhash.xxh3_64_intdigest(own.tobytes(), n) - (1 << 63), prefix

    return sketch


def _with_matches(sets: DataFrame, least: Column) -> DataFrame:
    """``(class, token, sharers)`` of tokens that other classes have too, for classes with at least ``least`` of them."""
    tokens = sets.select("class", least.cast("int").alias("least"), F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sharers")).filter("sharers > 1")
    return tokens.join(shared, "token")


def _costed_prefixes(matches: DataFrame) -> DataFrame:
    """``(class, token, asked, first)``: of each class's whole set, the prefix that promises the least work.

    Tokens are in order of rarity.  A class has ``spare`` more of them than a link needs, so the first ``m``
    tokens that it has in common with a partner are among its first ``spare + m``.  Asking for ``m`` matches thus means
    reading the sharers of ``spare + m`` tokens, of which at most one in ``m`` is a candidate to compare.
    ``asked`` is the ``m`` of least cost, and ``first`` marks the tokens that one match needs.
    """
    own = Window.partitionBy("class")
    by_rarity = own.orderBy("sharers", "token")
    asked = F.col("place") - F.col("spare")
    cost = F.col("read") * (1 + COMPARISON / asked)
    return (
        matches.withColumn("spare", F.count(F.lit(1)).over(own) - F.col("least")).filter("spare >= 0")
        .withColumn("place", F.row_number().over(by_rarity))
        .withColumn("read", F.sum(F.col("sharers") - 1).over(by_rarity.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("best", F.min(F.when(asked > 0, F.struct(cost.alias("cost"), asked.alias("asked")))).over(own))
        .filter("place <= spare + best.asked")
        .select("class", "token", F.col("best.asked").alias("asked"), (asked <= 1).alias("first"))
    )


def _meetings(prefixes: DataFrame) -> DataFrame:
    """``(class, token)``: where classes meet that have enough matches in their prefixes.

    Two linked classes have as many prefix tokens in common as the one that asks for fewer does.  So
    a class stays if, for some ``m`` up to what it asks, ``m`` of its tokens are shared with classes that ask for ``m`` or fewer.
    """
    shared = prefixes.groupBy("token").agg(F.count(F.lit(1)).alias("sharers"), F.min("asked").alias("fewest")).filter("sharers > 1")
    own = Window.partitionBy("class")
    return (
        prefixes.join(shared, "token")
        .withColumn("matches", F.row_number().over(own.orderBy("fewest", "token")))
        .withColumn("enough", F.max(F.col("matches") >= F.col("fewest")).over(own))
        .filter("enough and first").select("class", "token")
    )


def _linked(a: list[np.ndarray], b: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``a`` and ``b`` reach the threshold, as a matrix."""
    common = np.intersect1d(np.concatenate(a), np.concatenate(b))

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, tokens = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(common, tokens)
        here = common[np.minimum(at, len(common) - 1)] == tokens if len(common) else np.zeros(len(tokens), bool)
        return rows[here], at[here]

    both = np.zeros((len(a), len(b)), np.float32)
    (rows_a, at_a), (rows_b, at_b) = places(a), places(b)
    for start in range(0, len(common), width := 4096):
        parts = []
        for rows, at, size in ((rows_a, at_a, len(a)), (rows_b, at_b, len(b))):
            own = (at >= start) & (at < start + width)
            part = np.zeros((size, width), np.float32)
            part[rows[own], at[own] - start] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    sizes = np.add.outer([float(len(s)) for s in a], [float(len(s)) for s in b])
    return 100 * both.astype(float) >= percent * (sizes - both)


def _lowest(a: np.ndarray, b: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of ``a`` and ``b``, the lowest number among all that ``links`` join it to, over any steps."""
    none = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(links, a[:, None], none).min(axis=0))
        new_a = np.minimum(a, np.where(links, new_b, none).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _comparer(percent: int):
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        """For each class with links in its block: the lowest class it is joined to there, and its links."""
        out = [pd.DataFrame({"class": [], "other": [], "links": []}, dtype="int64")]
        for (_, i, j), members in rows.groupby(["group", "i", "j"], sort=False):
            members = members.drop_duplicates("class")
            first, second = members[members["block"] == i], members[members["block"] == j]
            if first.empty or second.empty:
                continue
            a, b = (side["tokens"].tolist() for side in (first, second))
            links = _linked(a, b, percent)
            if i == j:
                np.fill_diagonal(links, False)
            low, low_second = _lowest(first["class"].to_numpy(), second["class"].to_numpy(), links)
            sides = [(first, second, links, low), (second, first, links.T, low_second)][:1 if i == j else 2]
            for own, partners, matrix, lowest in sides:
                out.append(pd.DataFrame({"class": own["class"], "other": lowest,
                                         "links": matrix @ partners["copies"].to_numpy(np.int64)})[matrix.any(axis=1)])
        return pd.concat(out)

    return compare


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, label)``: the lowest node id of each node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst``.  Each round
    takes the lowest label among a node and its neighbours, then jumps each
    label to its own label; rounds stop when no label changes.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_rounds):
        spread = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
        stepped = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        jumped = (
            stepped.alias("s").join(stepped.alias("t"), F.col("s.label") == F.col("t.node"), "left")
            .select(F.col("s.node").alias("node"),
                    F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
        ).checkpoint()
        changed = jumped.join(labels, ["node", "label"], "left_anti").count()
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    return labels


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``row_key``, ``n_shingles``, ``component_id``, ``n_links`` and ``group``.

    Two documents link when their shingles of ``words`` words have a Jaccard
    similarity of ``percent`` or more; words are separated by white space and A to Z
    count as lower case.  A text with fewer words is one shingle.  ``component_id`` is the
    lowest id that links lead to, ``n_links`` the number of documents linked directly.
    ``group`` tells groups apart even where ids repeat; it is null for texts without words.
    Texts without words, and null texts, link with nothing.  Repeated rows are linked
    copies.  Null ids take part and are never the lowest.  Other columns are ignored.
    """
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
                        row_key(id_column, text_column).alias("row_key"))
    sketches = stored(keyed.select(
        "doc_id", "row_key",
        per_text(lambda: _sketcher(words, percent), "struct<n bigint, class bigint, tokens array<bigint>>", "text").alias("s"),
    ).select("doc_id", "row_key", "s.*"), "shingle-sketches")

    classes = sketches.filter("n > 0").groupBy("class").agg(
        F.first("n").alias("n"), F.first("tokens").alias("tokens"))
    first_matches = 1 + F.floor(F.col("n") * FIRST_MATCHES)
    hopeful = _with_matches(classes, first_matches).groupBy("class").agg(
        F.count(F.lit(1)).alias("found"), F.first("least").alias("least")).filter("found >= least")
    copies = sketches.filter("n > 0").groupBy("class").agg(F.count(F.lit(1)).alias("copies"), F.min("row_key").alias("row_key"))
    hopeful = stored(copies.join(hopeful.select("class"), "class"), "shingle-hopeful")

    few = hopeful.count() <= FEW_KEYS
    sets = stored(
        keyed.select("row_key", "text").join(F.broadcast(hopeful) if few else hopeful, "row_key")
        .select("class", "copies", per_text(lambda: Shingler(words), "array<bigint>", "text").alias("tokens"))
        .withColumn("n", F.size("tokens")), "shingle-sets")

    prefixes = stored(_costed_prefixes(_with_matches(sets.dropDuplicates(["class"]), F.ceil(F.col("n") * percent / 100))),
                      "shingle-prefixes")
    meetings = stored(_meetings(prefixes), "shingle-meetings")
    hosts = meetings.groupBy("token").agg(F.min("class").alias("host"))
    near = meetings.join(hosts, "token").filter("class != host").select(
        F.col("class").alias("src"), F.col("host").alias("dst")).distinct()
    groups = connected_components(meetings.select(F.col("class").alias("node")).distinct(), near)
    groups = stored(groups.select(F.col("node").alias("class"), F.col("label").alias("group")), "shingle-groups")

    blocks = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"), F.count(F.lit(1)).alias("size"))
    members = (
        sets.join(groups, "class").join(blocks.filter("size > 1"), "group")
        .withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
        .withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("i", F.least("block", "with")).withColumn("j", F.greatest("block", "with"))
    )
    bundles = max(1, groups.count() // BLOCK)
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(bundles))).otherwise(F.xxhash64("group", "i", "j"))
    links = stored(
        members.select(task.alias("task"), "group", "i", "j", "block", "class", "copies", "tokens")
        .groupBy("task").applyInPandas(_comparer(percent), "class bigint, other bigint, links bigint"), "shingle-links")
    joined = links.filter("class != other").select(F.col("class").alias("src"), F.col("other").alias("dst"))
    labels = connected_components(links.select(F.col("class").alias("node")).distinct(), joined)
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))

    firsts = sketches.filter("n > 0").groupBy("class").agg(
        F.min("doc_id").alias("lowest"), F.count(F.lit(1)).alias("copies"))
    linked = firsts.join(labels.withColumnRenamed("node", "class"), "class").join(counts, "class")
    lowest = linked.groupBy("label").agg(F.min("lowest").alias("component_id"))
    found = firsts.join(linked.join(lowest, "label").select("class", "label", "component_id", "links"), "class", "left").select(
        "class", F.coalesce("label", "class").alias("group"), F.coalesce("component_id", "lowest").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return sketches.join(found, "class", "left").select(
        "doc_id", "row_key", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n") > 0, F.col("group")).alias("group"))


def keep_one(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """The document of lowest id of each group of near duplicates; columns stay as they are.

    Among equal ids the lower hash of id and text decides; null ids come last.  Texts
    without words are all kept, but rows that repeat both id and text only once.
    """
    grouped = group_near_duplicates(docs, words, percent, id_column, text_column)
    alone = F.when(F.col("group").isNull(), F.col("row_key")).alias("alone")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = grouped.groupBy("group", alone).agg(first.alias("first")).select(F.col("first.row_key").alias("key"))
    # The document travels as one struct, so its columns can't clash with the key.
    return docs.select(F.struct(*docs.columns).alias("document"), row_key(id_column, text_column).alias("key")).join(
        kept, "key").dropDuplicates(["key"]).select("document.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 85% of their four-word shingles in common."""
    return group_near_duplicates(documents(spark, data_dir, "doc_id", "text"), words=4, percent=85).drop("row_key", "group")
