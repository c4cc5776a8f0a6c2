"""Streaming unlock ingest, daily unlock counts and price validity ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lootlake.functions import day_of, whole_number
from lootlake.operators.history import validity_ranges
from lootlake.plans.loads import RAW_UNLOCK_COLUMNS, load_unlock_batch, loaded_unlocks, with_unlock_month
from lootlake.plans.silver import price_observations, price_ranges_columns
from lootlake.session import stored
from lootlake.sources.incremental import BatchStore, new_rows

RANGE_BUCKETS = 64


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of Parquet files arriving in `path`, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# Unlock ingest ---------------------------------------------------------------


def ingest_unlocks(stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's new distinct raw unlock rows to the history store."""
    spark = stream.sparkSession
    store = BatchStore(spark, store_path)

    def sink(batch: DataFrame, batch_id: int) -> None:
        load_unlock_batch(store, int(batch_id), batch)

    return _run(stream, sink, checkpoint, available_now)


def ingested_unlocks(spark: SparkSession, store_path: str) -> DataFrame:
    """The ingested history, typed as the silver unlock table."""
    return loaded_unlocks(BatchStore(spark, store_path))


# Daily unlock counts ---------------------------------------------------------


def count_daily_unlocks(stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True):
    """Keep per (console, day, player) unlock counts of new distinct rows, batch by batch.

    Counts are additive partials, so a late row simply adds to its own day,
    however late it is.  Rows are stored by month; a repeat has its original's
    month, so each batch is compared with the months that it holds itself.
    """
    spark = stream.sparkSession
    rows = BatchStore(spark, f"{store_path.rstrip('/')}/rows")
    partials = BatchStore(spark, f"{store_path.rstrip('/')}/partials")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if batch_id <= rows.last_committed():
            return
        dated = with_unlock_month(batch).where(F.col("month").isNotNull())
        fresh = rows.prepare(batch_id, new_rows(dated, rows, RAW_UNLOCK_COLUMNS, "month"), by="month")
        counted = (
            fresh.select(
                F.col("source").alias("console"),
                day_of("date_acquired").alias("day"),
                whole_number("playerid").alias("playerid"),
            )
            .groupBy("console", "day", "playerid")
            .agg(F.count(F.lit(1)).alias("unlocks"))
        )
        partials.write(batch_id, counted)
        rows.commit(batch_id)

    return _run(stream, sink, checkpoint, available_now)


def daily_unlocks(spark: SparkSession, store_path: str) -> DataFrame:
    """Unlocks and distinct players per console and day from the committed partials."""
    rows = BatchStore(spark, f"{store_path.rstrip('/')}/rows")
    partials = BatchStore(spark, f"{store_path.rstrip('/')}/partials")
    done = rows.last_committed()
    if done < 0:
        return spark.createDataFrame([], "console string, day date, unlocks bigint, players bigint")
    p = spark.read.parquet(partials.data_path).where(F.col("batch_id") <= done)
    return p.groupBy("console", "day").agg(
        F.sum("unlocks").cast("bigint").alias("unlocks"), F.count_distinct("playerid").alias("players")
    )


# Price ranges ----------------------------------------------------------------


def maintain_price_ranges(
    stream: DataFrame, store_path: str, checkpoint: str, available_now: bool = True, buckets: int = RANGE_BUCKETS
):
    """Keep validity ranges current as quotes arrive, recomputing only the games touched.

    Observations are stored per batch; the ranges table is partitioned by a
    hash bucket of the game, and each micro-batch rewrites only the buckets of
    games it touched, from all their stored observations, so a late quote
    can split or merge ranges that were already published.
    """
    spark = stream.sparkSession
    root = store_path.rstrip("/")
    observations = BatchStore(spark, f"{root}/observations")
    ranges_path = f"{root}/ranges"
    bucket = F.pmod(F.xxhash64("console", "gameid"), F.lit(buckets)).cast("int")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch_id = int(batch_id)
        if batch_id <= observations.last_committed():
            return
        obs = stored(price_observations(batch).withColumn("bucket", bucket))
        touched = [r[0] for r in obs.select("bucket").distinct().collect()]
        if touched:
            earlier = observations.rows()
            history = obs if earlier is None else earlier.drop("batch_id").unionByName(obs)
            # All rows of a bucket go to one task, which writes one file for it.
            history = history.where(F.col("bucket").isin(touched)).repartition("bucket")
            ranges = validity_ranges(
                history, ["bucket", "console", "gameid"], "day", "price", tiebreak=["_at"]
            )
            (
                price_ranges_columns(ranges, keep=("bucket",))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket")
                .parquet(ranges_path)
            )
        observations.write(batch_id, obs.repartition("bucket"), by="bucket")

    return _run(stream, sink, checkpoint, available_now)


def price_ranges(spark: SparkSession, store_path: str) -> DataFrame:
    """The maintained ranges (the silver price columns)."""
    ranges = spark.read.parquet(f"{store_path.rstrip('/')}/ranges")
    return ranges.drop("bucket")
