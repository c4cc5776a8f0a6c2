"""How likely players are to stop playing, learned from those who stopped earlier.

The model looks at each console as it was at the cutoff, 91 days before its last unlock, and at four
earlier dates, each 91 days before the next.  At the earlier dates it is known who played again within 91 days; a logistic
regression learns from them how that follows from a player's days of play.  Nothing after the cutoff is
learned from, so the scores tell what could have been known then.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.operators.spread import spread
from lootlake.plans.activity import typed_unlocks

#: Days without an unlock after which a player counts as gone; also the days between the dates looked at.
GONE = 91

#: Earlier dates that the model learns from.
EARLIER = 4

#: Training rows are counted in steps of this size of each feature.
STEP = 0.125

FEATURES = ["idle", "active", "known", "active_in_year"]


def player_histories(unlocks: DataFrame) -> DataFrame:
    """(console, playerid, back, features, churned) of each player known by the date `back` periods before the cutoff.

    The features are logarithms of days: since the last unlock, with unlocks, since the first unlock, and
    with unlocks in the last year.
    """
    days = typed_unlocks(unlocks).where("playerid is not null and day is not null").select("console", "playerid", "day").distinct()
    ends = days.groupBy("console").agg(F.date_sub(F.max("day"), GONE).alias("cutoff"))
    back = F.explode(F.sequence(F.lit(0), F.lit(EARLIER))).alias("back")
    looked = spread(days, "console", "playerid").join(F.broadcast(ends), "console").select("console", "playerid", "day", "cutoff", back).withColumn("at", F.date_sub("cutoff", GONE * F.col("back")))
    before = F.col("day") <= F.col("at")
    seen = (
        looked.where(F.col("day") <= F.date_add("at", GONE))
        .groupBy("console", "playerid", "back", "at")
        .agg(
            F.min("day").alias("first"),
            F.max(F.when(before, F.col("day"))).alias("last"),
            F.count_if(before).alias("days"),
            F.count_if(before & (F.date_diff("at", "day") < 365)).alias("days_in_year"),
            (F.count_if(~before) == 0).alias("churned"),
        )
        .where("days > 0")
    )
    found = [F.date_diff("at", "last"), F.col("days"), F.date_diff("at", "first"), F.col("days_in_year")]
    return seen.select("console", "playerid", "back", *[F.log1p(c).alias(name) for c, name in zip(found, FEATURES, strict=True)], "churned")


def churn_risk_scores(unlocks: DataFrame) -> DataFrame:
    """(console, playerid, churn_risk, churned) of each player with an unlock by the console's cutoff.

    Without earlier players to learn from, every risk is 0.5.
    """
    histories = player_histories(unlocks).checkpoint()
    steps = [F.round(F.col(c) / STEP).alias(c) for c in FEATURES]
    # The steps bound the rows, and their order makes the fit the same whatever tasks they came from.
    counted = histories.where("back > 0").groupBy(*steps, F.col("churned").cast("double").alias("label")).agg(F.count("*").cast("double").alias("n"))
    samples = counted.repartition(1).sortWithinPartitions(*FEATURES, "label").select(*[(F.col(c) * STEP).alias(c) for c in FEATURES], "label", "n").checkpoint()
    current = histories.where("back = 0")
    if samples.isEmpty():
        return current.select("console", "playerid", F.lit(0.5).alias("churn_risk"), "churned")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(weightCol="n", regParam=1e-4).fit(vector.transform(samples))
    weighed = sum((F.lit(w) * F.col(c) for c, w in zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)), F.lit(model.intercept))
    return current.select("console", "playerid", (1 / (1 + F.exp(-weighed))).alias("churn_risk"), "churned")
