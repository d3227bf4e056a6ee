"""From raw documents to training sequences.

Each stage takes what its predecessor kept: documents that fail the quality
rules go, one document of each group of near duplicates stays, personal data is
masked, sources are mixed to their target weights, and the result is tokenised
and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import mixing, near_duplicates, packing, private_data, quality
from pricelens.llm.common import stored, vocabulary_path
from pricelens.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """Brings ``n_chars`` up to date after a stage that changes texts."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules, and host boilerplate from the others."""
    return _measured(quality.keep_good(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of lowest id among near duplicates."""
    return near_duplicates.keep_one(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by the name of its kind."""
    return _measured(private_data.mask_texts(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that each source has its target share of words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of equal length, a row per piece of a document."""
    return packing.pack(docs, vocabulary_path(packing.VOCABULARY))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("private data", mask_private_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table; each result is stored before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
