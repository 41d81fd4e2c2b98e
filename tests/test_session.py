"""Working folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from ratingsrec.session import checkpoint_base, recommended_conf, work_dir


def test_work_dirs_live_below_the_checkpoint_folder(spark):
    base = checkpoint_base(spark)
    assert base
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(f"{base}/work/x-") and b.startswith(f"{base}/work/x-")
    assert spark.sparkContext.getCheckpointDir()


def test_recommended_conf_is_a_copy():
    conf = recommended_conf()
    conf["spark.sql.adaptive.enabled"] = "false"
    assert recommended_conf()["spark.sql.adaptive.enabled"] == "true"
