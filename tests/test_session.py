"""Session helpers: the shared work folder and the recommended settings."""

from starmart.session import RECOMMENDED_CONF, build_session, fresh_work_path, work_path, work_root


def test_work_paths_live_below_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")
    assert work_path(spark, "lake").startswith(root + "/")
    a, b = fresh_work_path(spark, "x"), fresh_work_path(spark, "x")
    assert a != b and a.startswith(work_path(spark, "x"))


def test_build_session_applies_recommended_settings(spark):
    session = build_session()
    assert session is spark
    for key in ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        assert session.conf.get(key) == RECOMMENDED_CONF[key]
