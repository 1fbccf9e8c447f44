from callscope.session import ROCKSDB_PROVIDER, recommended_conf


def test_partitions_follow_input_size():
    small = recommended_conf(10 * 2**20)
    big = recommended_conf(100 * 2**40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 409600
    assert big["spark.sql.shuffle.partitions"] == "100000"
    assert big["spark.sql.streaming.stateStore.providerClass"] == ROCKSDB_PROVIDER
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
