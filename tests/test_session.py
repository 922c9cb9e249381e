from campuslens.session import MB, scale_settings


def test_scale_settings_for_a_large_cluster():
    conf = scale_settings(100 * 1024 ** 4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) * 256 * 2**20 >= 100 * 10**12
    assert int(conf["spark.sql.files.maxPartitionBytes"]) == 512 * MB
    small = scale_settings(10 * MB, 8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
