"""Tests for SparkSession defaults and session cloning."""

from unittest.mock import patch

from postpulse.session import build_session, rebind_to_session, clone_session

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def test_default_log_level_is_warn(spark):
    with patch.object(spark.sparkContext, "setLogLevel") as mock_set_log_level:
        build_session()
    mock_set_log_level.assert_called_once_with("WARN")


def test_cloned_session_inherits_settings_and_isolates_overrides(spark):
    cloned_session = clone_session(spark, {AQE_ENABLED_KEY: "false"})
    assert (
        spark.conf.get(AQE_ENABLED_KEY),
        cloned_session.conf.get(AQE_ENABLED_KEY),
    ) == ("true", "false")
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "8"
    rebound_df = rebind_to_session(cloned_session, spark.range(3))
    assert rebound_df.sparkSession is cloned_session and rebound_df.count() == 3
