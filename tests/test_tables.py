from pyspark.sql import functions as F

from pricelens.sources.tables import Workspace


def frame(spark, rows):
    return spark.createDataFrame(rows, "id string, v int")


def test_versioned_replace_keeps_old_versions_readable(spark):
    t = Workspace(spark).versioned("t", frame(spark, []).schema)
    assert t.read().count() == 0 and not t.exists()
    t.replace(frame(spark, [("a", 1)]))
    first = t.current_path()
    t.replace(t.read().withColumn("v", F.col("v") + 1))
    assert t.current_path() != first
    assert [r.v for r in t.read().collect()] == [2]
    assert [r.v for r in spark.read.parquet(first).collect()] == [1]


def test_append_table_reads_seeds_and_segments(spark, tmp_path):
    seed = str(tmp_path / "seed")
    frame(spark, [("s", 0)]).write.parquet(seed)
    t = Workspace(spark).appendable("h", frame(spark, []).schema, seeds=[seed])
    t.append(frame(spark, [("a", 1)]))
    t.append(frame(spark, [("b", 2)]), segment=7)
    assert t.has_segment(7)
    assert sorted(r.id for r in t.read().collect()) == ["a", "b", "s"]


def by_hour():
    return F.substring(F.col("id"), 3, 13)


def test_only_touched_partitions_are_read_and_rewritten(spark, tmp_path):
    seed = str(tmp_path / "seed")
    frame(spark, [("1_2026-06-01_00", 1), ("2_2026-06-01_01", 1), (None, 7)]).write.parquet(seed)
    t = Workspace(spark).partitioned("p", frame(spark, []).schema, by_hour, seed)
    untouched = {f for f in t.read().inputFiles() if "2026-06-01_01" in f}
    touched = frame(spark, [("1_2026-06-01_00", 5), ("3_2026-06-01_00", 5)])
    assert t.partitions_of(touched) == ["2026-06-01_00"]
    assert t.replace(t.read(["2026-06-01_00"]).filter("v > 1").unionByName(touched)) == 2
    assert {r.id: r.v for r in t.read().collect()} == {"1_2026-06-01_00": 5, "3_2026-06-01_00": 5, "2_2026-06-01_01": 1, None: 7}
    one_hour = t.read(["2026-06-01_01"])
    assert [tuple(r) for r in one_hour.collect()] == [("2_2026-06-01_01", 1)]
    plan = one_hour._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026-06-01_01" in plan.split("PartitionFilters")[1].split("]")[0]
    assert untouched and untouched <= set(t.read().inputFiles())
    assert Workspace(spark).partitioned("none", frame(spark, []).schema, by_hour, str(tmp_path / "no")).read().count() == 0
