from reelhouse.session import fresh_location, shared_root


def test_scratch_locations_live_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == named.rstrip("/")
    a, b = fresh_location(spark, "job"), fresh_location(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
