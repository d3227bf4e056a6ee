from pricelens.session import recommended_conf, shuffle_partitions


def test_shuffle_partitions_follow_input_size():
    assert shuffle_partitions(None, 8) == 16
    assert shuffle_partitions(10 * (1 << 30), 8) == 16
    assert shuffle_partitions(500 * (1 << 30), 8) == 500
    assert shuffle_partitions(100 * (1 << 40), 8000) == 100_000


def test_recommended_conf_enables_adaptive_skew_handling():
    conf = recommended_conf(1 << 40, 64)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.session.timeZone"] == "UTC"
    assert conf["spark.sql.shuffle.partitions"] == "1024"
