"""Near-duplicate listings: title TF-IDF, similar pairs, clusters, cheapest per cluster.

Vectors are ``(product_id, term, weight)`` rows.  Similar pairs are found
without comparing every pair:

1. Products with the same term counts have the same vector, so they are
   collapsed to one *signature* first; pairs inside a signature have cosine 1.
2. Prefix filtering (Bayardo, Ma and Srikant, "Scaling up all pairs
   similarity search", WWW 2007): terms are put in one global order, rarest
   first, and each vector indexes only the shortest prefix whose remaining
   suffix has norm below the threshold.  Two unit vectors with cosine at
   least ``t`` share their first common term inside both prefixes, so joining
   prefixes on the term finds every qualifying pair.  What the terms from
   there on can add to the cosine is bounded by the two weights of that term
   and the norms of what follows it; pairs below the threshold by this bound
   are dropped within the join.
3. Each candidate pair's cosine is then computed exactly from the full
   vectors and tested after rounding to 9 decimals.

Clusters are the connected components of the pair graph, found by repeated
min-label propagation over the edges with pointer jumping, checkpointed
every round so the lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.expressions import title_terms

# Slack below the threshold for the prefix bound, so rounding of the cosine
# to 9 decimals and floating error can never lose a pair.
_PREFIX_SLACK = 1e-6


def term_counts(docs: DataFrame, key: str = "product_id", title: str = "title") -> DataFrame:
    """``(key, term, tf)``: occurrences of each term in each document's title."""
    return (
        docs.select(key, F.explode(title_terms(title)).alias("term"))
        .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    )


def title_tfidf(docs: DataFrame, key: str = "product_id", title: str = "title") -> DataFrame:
    """L2-normalised ``tf * (ln((1 + n) / (1 + df)) + 1)`` per document and term.

    ``n`` counts every document, with or without terms.
    """
    n = docs.agg(F.count(F.lit(1))).scalar()
    tf = term_counts(docs, key, title)
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = tf.join(df, "term").withColumn(
        "raw", F.col("tf") * (F.log((F.lit(1) + n) / (F.lit(1) + F.col("df"))) + F.lit(1.0)))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(key)))
    return raw.select(key, "term", (F.col("raw") / norm).alias("weight"), "df", "tf")


def signatures(weights: DataFrame, key: str = "product_id") -> DataFrame:
    """``(key, sig)``: ``sig`` is the lowest key among documents with the same
    term counts, which have the same vector."""
    per_doc = weights.groupBy(key).agg(
        F.sha2(F.array_join(F.sort_array(F.collect_list(
            F.concat_ws("\u0001", F.col("term"), F.col("tf").cast("string")))), "\u0002"), 256)
        .alias("shape"))
    lowest = per_doc.groupBy("shape").agg(F.min(key).alias("sig"))
    return per_doc.join(lowest, "shape").select(key, "sig")


#: Steps between 0 and 1 by which blocks of a term's titles are told apart.
BLOCKS = 20


def _prefixes(vectors: DataFrame, threshold: float) -> DataFrame:
    """Terms of each signature's prefix under the global (rarest first) order.

    ``rest`` is the norm of the terms after one.
    """
    order = Window.partitionBy("sig").orderBy(F.col("df").desc(), F.col("term").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    suffix_norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(order))
    bound = threshold - _PREFIX_SLACK
    rest = F.sqrt(F.greatest(F.col("suffix_norm") * F.col("suffix_norm") - F.col("weight") * F.col("weight"), F.lit(0.0)))
    return vectors.withColumn("suffix_norm", suffix_norm).filter(F.col("suffix_norm") >= F.lit(bound)).select(
        "sig", "term", "weight", rest.alias("rest"))


def candidate_pairs(vectors: DataFrame, threshold: float) -> DataFrame:
    """``(sig_a, sig_b)`` that may reach the threshold; every pair that does is among them.

    Signatures that share a term are put into blocks by the term's weight and what follows it.  Blocks
    bound the cosine of their members, so blocks that can't reach the threshold never meet: a term
    that all titles have, and that weighs little in them, costs a few block pairs instead of all title pairs.
    """
    least = F.lit(threshold - _PREFIX_SLACK)

    def most(a: str, b: str) -> Column:
        """The highest cosine of two rows, or of two blocks."""
        return F.col(f"{a}.weight") * F.col(f"{b}.weight") + F.col(f"{a}.rest") * F.col(f"{b}.rest")

    pre = _prefixes(vectors, threshold).withColumn(
        "block", F.struct(*[F.ceil(F.col(c) * BLOCKS).alias(c) for c in ("weight", "rest")])).checkpoint()
    blocks = pre.select("term", "block").distinct().select("term", "block", *[
        (F.col(f"block.{c}") / BLOCKS).alias(c) for c in ("weight", "rest")])
    meeting = blocks.alias("x").join(blocks.alias("y"), "term").filter(most("x", "y") >= least).select(
        "term", F.col("x.block").alias("block"), F.col("y.block").alias("other"))
    a, b = pre.join(meeting, ["term", "block"]).alias("a"), pre.alias("b")
    return (
        a.join(b, (F.col("a.term") == F.col("b.term")) & (F.col("a.other") == F.col("b.block"))
               & (F.col("a.sig") < F.col("b.sig")) & (most("a", "b") >= least))
        .select(F.col("a.sig").alias("sig_a"), F.col("b.sig").alias("sig_b")).distinct()
    )


def similar_signatures(weights: DataFrame, sigs: DataFrame, threshold: float = 0.8,
                       key: str = "product_id") -> DataFrame:
    """``(sig_a, sig_b, cosine)`` with ``sig_a < sig_b`` and rounded cosine >= threshold."""
    vectors = (weights.join(sigs, key).filter(F.col(key) == F.col("sig"))
               .select("sig", "term", "weight", "df"))
    candidates = candidate_pairs(vectors, threshold)
    va = vectors.select(F.col("sig").alias("sig_a"), "term", F.col("weight").alias("wa"))
    vb = vectors.select(F.col("sig").alias("sig_b"), "term", F.col("weight").alias("wb"))
    dots = (
        candidates.join(va, "sig_a").join(vb, ["sig_b", "term"])
        .groupBy("sig_a", "sig_b").agg(F.round(F.sum(F.col("wa") * F.col("wb")), 9).alias("cosine"))
    )
    return dots.filter(F.col("cosine") >= F.lit(float(threshold)))


def similar_pairs(docs: DataFrame, threshold: float = 0.8, key: str = "product_id",
                  title: str = "title") -> DataFrame:
    """Every unordered document pair with rounded cosine at least ``threshold``.

    The weights and signatures feed several joins, so each is checkpointed
    once instead of being recomputed by every consumer.
    """
    weights = title_tfidf(docs, key, title).checkpoint()
    sigs = signatures(weights, key).checkpoint()
    between = similar_signatures(weights, sigs, threshold, key)
    ma = sigs.select(F.col("sig").alias("sig_a"), F.col(key).alias("product_a"))
    mb = sigs.select(F.col("sig").alias("sig_b"), F.col(key).alias("product_b"))
    across = between.join(ma, "sig_a").join(mb, "sig_b").select(
        F.least("product_a", "product_b").alias("product_a"),
        F.greatest("product_a", "product_b").alias("product_b"), "cosine")
    self_cos = weights.groupBy(key).agg(F.round(F.sum(F.col("weight") * F.col("weight")), 9).alias("cosine"))
    same = (
        sigs.alias("x").join(sigs.alias("y"), (F.col("x.sig") == F.col("y.sig")) & (F.col(f"x.{key}") < F.col(f"y.{key}")))
        .select(F.col(f"x.{key}").alias("product_a"), F.col(f"y.{key}").alias("product_b"))
        .join(self_cos.withColumnRenamed(key, "product_a"), "product_a")
        .filter(F.col("cosine") >= F.lit(float(threshold)))
    )
    return across.unionByName(same)


def _both(df: DataFrame, names: tuple[str, str], *pairs: tuple[str, str]) -> DataFrame:
    """A row for each of the ``pairs`` of columns, under the same two names."""
    return df.select(F.inline(F.array(*[F.struct(*[F.col(c).alias(n) for c, n in zip(pair, names)]) for pair in pairs])))


def _equal_sets(a: DataFrame, b: DataFrame) -> bool:
    return a.count() == b.count() and a.join(b, a.columns, "left_anti").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, label)``: the lowest node id of each node's component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src, dst``.  Two steps alternate until no link
    changes: each node links its higher neighbours to the lowest node around it, then its
    lower neighbours and itself to the lowest of those.  Chains shrink by a factor each time, links never
    become more than there were at first, and what remains links every node to its label.
    """
    links = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).filter(
        "high > low").distinct().checkpoint()
    while True:
        around = _both(links, ("node", "other"), ("high", "low"), ("low", "high"))
        lowest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("lowest"))
        higher = around.filter("other > node").join(lowest, "node").select(
            F.col("other").alias("high"), F.col("lowest").alias("low")).distinct().checkpoint()
        lowest = higher.groupBy("high").agg(F.min("low").alias("lowest"))
        lower = _both(higher.join(lowest, "high"), ("high", "low"), ("low", "lowest"), ("high", "lowest")).filter(
            "high > low").distinct().checkpoint()
        if _equal_sets(lower, links):
            return nodes.join(links.withColumnRenamed("high", "node"), "node", "left").select(
                "node", F.coalesce("low", "node").alias("label"))
        links = lower


def title_clusters(docs: DataFrame, threshold: float = 0.8, key: str = "product_id",
                   title: str = "title") -> DataFrame:
    """``(key, cluster_id, size)``: connected components of similar titles.

    A document without terms, or without similar titles, is its own cluster;
    ``cluster_id`` is the lowest key in the cluster.
    """
    weights = title_tfidf(docs, key, title).checkpoint()
    sigs = signatures(weights, key).checkpoint()
    between = similar_signatures(weights, sigs, threshold, key)
    nodes = sigs.select(F.col("sig").alias("node")).distinct()
    labels = connected_components(nodes, between.select(F.col("sig_a").alias("src"), F.col("sig_b").alias("dst")))
    clustered = sigs.join(labels.withColumnRenamed("node", "sig"), "sig").select(key, F.col("label").alias("cluster_id"))
    every = docs.select(key).distinct().join(clustered, key, "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", F.col(key)))
    sizes = every.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return every.join(sizes, "cluster_id").select(key, "cluster_id", "size")


def cheapest_per_cluster(docs: DataFrame, clusters: DataFrame, key: str = "product_id",
                         price: str = "last_price") -> DataFrame:
    """Per cluster, the document with the lowest price (null loses), ties to the lowest key."""
    rank = F.struct(F.col(price).isNull().alias("missing"), F.col(price).alias("p"), F.col(key).alias("k"))
    joined = docs.join(clusters, key)
    best = joined.groupBy("cluster_id", "size").agg(F.min(rank).getField("k").alias(key))
    return best.join(docs, key)
