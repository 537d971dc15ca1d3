"""Run date and work-folder rules of the session helpers."""

from subscope.session import AS_OF_SETTING, DEFAULT_AS_OF, run_date, work_dir


def test_run_date_prefers_argument_then_setting(spark):
    assert run_date(spark, "2025-05-05") == "2025-05-05"
    old = spark.conf.get(AS_OF_SETTING, None)
    try:
        spark.conf.unset(AS_OF_SETTING)
        assert run_date(spark) == DEFAULT_AS_OF
        spark.conf.set(AS_OF_SETTING, "2024-02-29")
        assert run_date(spark) == "2024-02-29"
    finally:
        if old is None:
            spark.conf.unset(AS_OF_SETTING)
        else:
            spark.conf.set(AS_OF_SETTING, old)


def test_work_folders_are_new_and_under_the_checkpoint_folder(spark):
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b
    assert a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
