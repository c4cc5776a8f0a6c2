"""Churn risk on the sf0.01 unlocks: better than the days since the last unlock, and blind to what came later."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lootlake.plans.activity import typed_unlocks
from lootlake.plans.churn import GONE, churn_risk_scores
from lootlake.sources.feeds import read_table


def ranking(score: pd.Series, churned: pd.Series) -> float:
    """Share of (churned, other) pairs in which the churned player has the higher score; ties count half."""
    ranks, n = score.rank(), int(churned.sum())
    return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (len(churned) - n))


@pytest.fixture(scope="module")
def unlocks(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "unlocks")


def test_scores_rank_better_than_recency_and_ignore_later_rows(spark, unlocks):
    scores = churn_risk_scores(unlocks)
    found = scores.toPandas().set_index(["console", "playerid"]).sort_index()
    days = typed_unlocks(unlocks).where("playerid is not null and day is not null")
    ends = days.groupBy("console").agg(F.max("day").alias("end"))
    known = days.join(ends, "console").withColumn("cutoff", F.date_sub("end", GONE))
    last = known.groupBy("console", "playerid").agg(
        F.max(F.when(F.col("day") <= F.col("cutoff"), -F.date_diff("cutoff", "day"))).alias("last"), (F.max("day") <= F.max("cutoff")).alias("churned")
    )
    expected = last.where("last is not null").toPandas().set_index(["console", "playerid"]).sort_index()
    assert found.index.equals(expected.index) and (found["churned"] == expected["churned"]).all()
    assert found["churn_risk"].between(0, 1).all()
    assert abs(found["churn_risk"].mean() - found["churned"].mean()) < 0.1
    assert ranking(found["churn_risk"], found["churned"]) > ranking(-expected["last"], found["churned"]) + 0.03

    day = F.to_date(F.substring("date_acquired", 1, 10), "yyyy-MM-dd")
    dated = unlocks.where(F.col("date_acquired").rlike("^[0-9]{4}-"))
    early = dated.join(ends.withColumnRenamed("console", "source"), "source").where((day <= F.date_sub("end", GONE)) | (day == F.col("end")))
    without = churn_risk_scores(early.select(*unlocks.columns)).toPandas().set_index(["console", "playerid"]).sort_index()
    assert without["churn_risk"].equals(found["churn_risk"])


def test_no_earlier_players_and_no_rows(spark, unlocks):
    one = spark.createDataFrame([("steam", "1", "5_1", "2024-01-01"), ("steam", "2", "5_1", "2024-06-01")], unlocks.schema)
    assert [tuple(r) for r in churn_risk_scores(one).collect()] == [("steam", 1, 0.5, True)]
    assert churn_risk_scores(one.where("false")).count() == 0
