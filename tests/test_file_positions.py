"""Positions of rows in the files that they are read from."""

from __future__ import annotations

import os

from lootlake.operators.dense_key import with_file_position


def test_positions_follow_files_and_their_rows_without_a_shuffle(spark, scratch):
    path = os.path.join(scratch, "numbers")
    spark.range(0, 100, 1, 4).write.parquet(path)
    keyed = with_file_position(spark.read.parquet(path), "position")
    assert "hashpartitioning" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in keyed._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.position, r.id) for r in keyed.collect()) == [(i + 1, i) for i in range(100)]
