from tripcast.session import ensure_shared_dir, fresh_dir


def test_shared_dir_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert ensure_shared_dir(spark) == configured.rstrip("/")
    a, b = fresh_dir(spark, "x"), fresh_dir(spark, "x")
    assert a != b and a.startswith(configured.rstrip("/"))
