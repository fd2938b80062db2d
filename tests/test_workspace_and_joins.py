"""Shared folders come from the session; dimensions are broadcast only when provably small."""

from __future__ import annotations

import contextlib
import io

from tripflow.operators.joins import broadcast_if_small
from tripflow.workspace import fresh_path, shared_root


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_paths_live_below_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root.rstrip("/") in (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir"))
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root + "/job-")


def test_broadcast_only_within_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(100).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in _plan(facts.join(broadcast_if_small(dim, max_rows=100), "k"))
        assert "BroadcastHashJoin" not in _plan(facts.join(broadcast_if_small(dim, max_rows=99), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
