"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, _parse_datatype_string

from pricelens.sources.tables import Workspace, read_table

#: What separates words: the space and the characters from tab to carriage return.
#: ``bytes.split()`` splits on exactly these.
SPACES = b" \t\n\x0b\x0c\r"
#: Lets Spark delete a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(*columns)


def vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """A vocabulary file in ``tokenizer_dir``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def per_text(make: Callable[[], Callable], returns: str, *columns: str | Column) -> Column:
    """A column computed text by text in Arrow batches.

    ``make`` runs once per task and returns the function for one text (with
    further arguments for further columns), so models and caches are built
    once.  The function gets None for null and returns a plain value or, for
    a struct, a tuple in the order of its fields.
    """
    kind: DataType = _parse_datatype_string(returns)
    arrow = to_arrow_type(kind)
    names = [f.name for f in kind.fields] if hasattr(kind, "fields") else None

    def convert(values: list) -> pa.Array:
        if names is None:
            return pa.array(values, arrow)
        parts = list(zip(*values)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(p, f.type) for p, f in zip(parts, arrow)], fields=list(arrow))

    if len(columns) == 1:
        def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            function = make()
            for batch in batches:
                yield convert([function(x.as_py()) for x in batch])
        run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    else:
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            function = make()
            for batch in batches:
                yield convert([function(*(x.as_py() for x in row)) for row in zip(*batch)])
        run.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, kind)(*columns)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the folder the cluster shares, and read it from there.

    What several later steps read is then computed once, and a lost executor
    cannot change it.  Nothing reads the shuffle files of the write again, so they go at once.
    """
    spark = df.sparkSession
    path = Workspace(spark).path(name)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> Column:
    """A 64-bit hash of some columns, nulls told from empty values; rows that repeat share it."""
    return F.xxhash64(*[x for c in columns for x in (F.col(c), F.col(c).isNull())])


def span_digest(spans: Column) -> Column:
    """Lower-case hex SHA-256 of a ``kind:start:end,...`` text."""
    return F.sha2(spans, 256)


def span_text(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then in the order of ``kinds``."""
    spans = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
