"""Session preparation and the shared work folder."""

from __future__ import annotations

from fleetlake.session import ROCKSDB_PROVIDER, STATE_PARTITION_BYTES, STATE_STORE_KEY, new_work_dir, prepare_session, state_for, work_root


def test_prepare_keeps_a_chosen_state_store_and_sets_utc(spark):
    chosen = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    before = spark.conf.get(STATE_STORE_KEY)
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    spark.conf.set(STATE_STORE_KEY, chosen)
    try:
        prepare_session(spark)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get(STATE_STORE_KEY) == chosen
    finally:
        spark.conf.set(STATE_STORE_KEY, before or ROCKSDB_PROVIDER)


def test_work_dirs_are_fresh_folders_under_the_checkpoint_dir(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_prepare_defaults_the_state_store_to_rocksdb(spark):
    before = spark.conf.get(STATE_STORE_KEY, None)
    spark.conf.unset(STATE_STORE_KEY)
    try:
        prepare_session(spark)
        assert spark.conf.get(STATE_STORE_KEY) == ROCKSDB_PROVIDER
    finally:
        if before:
            spark.conf.set(STATE_STORE_KEY, before)


def test_a_stream_gets_state_partitions_for_its_input(spark):
    key, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "500")
        for waiting, want in ((0, cores), (STATE_PARTITION_BYTES * 100, 100), (STATE_PARTITION_BYTES * 900, 500)):
            with state_for(spark, waiting):
                assert int(spark.conf.get(key)) == want
            assert spark.conf.get(key) == "500"
    finally:
        spark.conf.set(key, before)
