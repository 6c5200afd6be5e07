"""Session settings: the SQL settings apply to a running session."""

from voltaic.session import SQL_CONF, apply_sql_settings


def test_sql_settings_apply_to_a_running_session(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_sql_settings(spark)
    for key, value in SQL_CONF.items():
        assert spark.conf.get(key) == value
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    ids = spark.range(10)
    assert ids.groupBy((ids["id"] % 3).alias("k")).count().count() == 3
