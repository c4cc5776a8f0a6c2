"""Search for test items inside long documents, by containment of word shingles.

A test item is far shorter than the documents that may quote it, so the
similarity of whole sets says nothing.  What counts is how much of the item the
document contains.  Items are partitioned by the size of their shingle sets.
Small ones are searched for by all their shingles, larger ones by a MinHash
sketch, their smallest hashes; each partition has its own number of hashes that
a document must hold, set so that a contained item isn't missed.  Documents that
pass are verified: they must contain at least 75% of the item's shingles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.llm.common import least_shared, only_ids, shingle_hashes, small_side, store

#: Contained share of an item's shingles, in percent.
PERCENT = 75

#: Items with more shingles than this are searched for by their smallest SKETCH hashes.
SKETCH = 32


def _hits(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """(id, item, hits): how many of an item's listed hashes each document holds."""
    hashes = docs.select("id", F.explode(shingle_hashes(F.lower("text"))).alias("hash"))
    return hashes.join(small_side(listed), "hash").groupBy("id", "item").agg(F.count("*").alias("hits"))


def contained_items(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """(id, item id, share): the items that documents contain, and how much of each.

    Case is ignored.  Items of under five words have no shingles; they can't be told from
    chance and are in no result, nor are rows without an id or text.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = items.where(F.col(item_col).isNotNull()).select(
        F.col(item_col).alias("item"), F.sort_array(shingle_hashes(F.lower(item_text_col))).alias("hashes")
    )
    sets = store(sets.where(F.size("hashes") > 0).dropDuplicates(), "item-shingles").withColumn("size", F.size("hashes"))

    sketched = sets.select("item", F.explode(F.slice("hashes", 1, SKETCH)).alias("hash")).distinct()
    small = F.ceil(F.col("size") * PERCENT / 100)
    needed = sets.groupBy("item").agg(
        F.min(F.when(F.col("size") <= SKETCH, small).otherwise(least_shared(SKETCH, PERCENT / 100))).alias("needed")
    )
    candidates = _hits(texts, store(sketched, "item-sketches")).join(needed, "item").where("hits >= needed").select("id", "item")
    candidates = store(candidates, "item-candidates")

    suspects = only_ids(texts, store(candidates.select("id").distinct(), "suspect-ids"), "id")
    whole = store(sets.select("item", F.explode("hashes").alias("hash")).distinct(), "item-hashes")
    sizes = whole.groupBy("item").agg(F.count("*").alias("size"))
    return (
        _hits(suspects, whole)
        .join(candidates, ["id", "item"])
        .join(sizes, "item")
        .where(F.col("hits") * 100 >= F.col("size") * PERCENT)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("hits") / F.col("size")).alias("share"))
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the documents that contain a test item."""
    found = contained_items(docs, items, id_col, text_col).select(id_col).distinct()
    return only_ids(docs, store(found, "contaminated-ids"), id_col, keep=False)
