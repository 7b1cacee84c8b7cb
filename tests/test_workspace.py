"""Scratch folders live under the session's checkpoint folder."""

from __future__ import annotations

from scorewise.workspace import checkpoint_root, new_folder


def test_new_folders_are_fresh_and_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert root == (configured or spark.sparkContext.getCheckpointDir()).rstrip("/")
    first, second = new_folder(spark, "job"), new_folder(spark, "job")
    assert first != second
    assert first.startswith(root + "/scorewise/job-") and second.startswith(root + "/scorewise/job-")
