"""Working folders live under the session's checkpoint folder."""

from __future__ import annotations

from plugmetrics.session import checkpoint_root, work_path


def test_work_paths_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert root.replace("file:", "").startswith(configured.replace("file:", ""))
    a, b = work_path(spark, "job"), work_path(spark, "job")
    assert a != b and a.startswith(root + "/plugmetrics/job-")
