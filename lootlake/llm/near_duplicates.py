"""Near-duplicate documents by bottom-k sketches of their word shingles.

Every text becomes the set of its five-word shingles under one hash function.
Two documents are linked when their sets have a Jaccard similarity of at least
0.75; linked documents form components, and the smallest id of each stays.

1. Texts with the same set are one class; only one member goes on.
2. Each class keeps the k smallest hashes of its set (its sketch).  Similar
   sets share most of their sketches, so each class is listed only under its
   rarest retained values: as many as are needed to meet every similar class in
   at least one list.  Common passages are frequent values and open no lists.
3. In each list, all members are compared with its most central member.  This
   joins a group of thousands of copies by as many pairs, not their square.
4. The classes that have met are listed again, by the rarest shingles of their
   full sets.  There only members outside a list's largest component are
   compared with the rest, and only if what each has in common with that
   component's core leaves room for a link.  So no link is lost.
5. Pairs are filtered by the similarity that the union of their sketches
   estimates, then verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.llm.common import least_shared, only_ids, small_side, store
from lootlake.llm.shingle_sets import shingle_set
from lootlake.operators.graph import connected_components

#: Links need 100 * shared >= PERCENT * united.
PERCENT = 75

#: Retained hashes a document.
SKETCH = 64


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _in_slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _sketch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
        digests = [blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        columns = [
            batch.column(0),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array(digests, pa.binary()),
            _lists([s[:SKETCH] for s in sets]),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "digest", "sketch"])


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _in_slices(batches):
        sets = [shingle_set(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), _lists(sets)], ["id", "shingles"])


def _rarest_values(classes: DataFrame) -> DataFrame:
    """(value, id, n, central): the retained values under which each class is listed.

    Of a similar class's sketch, at least `least_shared` values are in this one's.  In any
    common order, the first of them is among this sketch's first (size - least_shared + 1)
    values; the order is by frequency, rarest first.
    """
    values = classes.select("id", "n", F.explode("sketch").alias("value"))
    frequent = values.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    needed = F.least(F.ceil(F.col("n") * PERCENT / 100), F.lit(least_shared(SKETCH, PERCENT / 100))).cast("int")
    return (
        values.join(frequent, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "value"))).alias("held"), F.sum("held_by").alias("central"))
        .withColumn("needed", needed)
        .where(F.size("held") >= F.col("needed"))
        .select("id", "n", "central", F.explode(F.slice("held", 1, F.size("held") - F.col("needed") + 1)).alias("held"))
        .select("held.value", "id", "n", "central")
    )


def _exact_lists(sets: DataFrame) -> DataFrame:
    """(value, id, n, shared, left): shingles under which two similar sets surely meet.

    A set's shingles are ordered by frequency, rarest first; `left` is how many from this one
    on are in any other set.  It bounds what the set has in common with a set that it meets here
    first, and entries that leave too little for any partner are not listed.  `shared` is how
    many of all its shingles are in any other set.
    """
    shingles = sets.select("id", F.size("shingles").alias("n"), F.explode("shingles").alias("value"))
    frequent = shingles.groupBy("value").agg(F.count("*").alias("held_by")).where("held_by > 1")
    return (
        shingles.join(frequent, "value")
        .groupBy("id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held_by", "value"))).alias("held"))
        .select("id", "n", F.size("held").alias("shared"), F.posexplode("held").alias("before", "held"))
        .select("held.value", "id", "n", "shared", (F.col("shared") - F.col("before")).alias("left"))
        .where(F.col("left") * 100 >= F.col("n") * PERCENT)
    )


def _central_pairs(listed: DataFrame) -> DataFrame:
    """Pairs of each list's most central member with its other members."""
    centre = listed.groupBy("value").agg(F.max(F.struct("central", "id")).alias("centre"))
    return (
        listed.join(centre, "value")
        .where("id != centre.id")
        .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b"))
        .distinct()
    )


def _cores(members: DataFrame, sets: DataFrame) -> DataFrame:
    """(component, core): the shingles that more than half of a component's members hold; `members` is (id, component)."""
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    held = members.join(sets, "id").select("component", F.explode("shingles").alias("shingle"))
    counts = held.groupBy("component", "shingle").agg(F.count("*").alias("held_by")).join(sizes, "component")
    return counts.where("2 * held_by > size").groupBy("component").agg(F.collect_list("shingle").alias("core"))


def _crossing_pairs(listed: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of members that no link joins yet, for each list with several components.

    What two members have in common lies inside the core of the list's largest component or
    outside it.  Inside, near copies lack few shingles of the core, so these `missing` ones tell
    exactly how many they share; outside, it is at most the smaller `beyond`.  Only pairs with
    room for a link leave the join.
    """
    known = listed.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = known.groupBy("value", "component").agg(F.count("*").alias("members"))
    mixed = (
        parts.groupBy("value")
        .agg(F.max(F.struct("members", "component")).alias("largest"), F.count("*").alias("parts"))
        .where("parts > 1")
        .select("value", F.col("largest.component").alias("largest"))
    )
    members = store(known.join(mixed, "value"), "list-members")
    largest = members.select(F.col("largest").alias("component")).distinct()
    cores = store(_cores(known.select("id", "component").distinct().join(largest, "component"), sets), "component-cores")
    missing = F.array_except("core", "shingles")
    within = F.size("core") - F.size(missing)
    held = (
        members.select("id", "shared", "largest")
        .distinct()
        .join(cores.withColumnRenamed("component", "largest"), "largest")
        .join(sets, "id")
        .select(
            "id",
            "largest",
            within.alias("within"),
            F.greatest(F.lit(0), F.col("shared") - within).alias("beyond"),
            F.when(F.size(missing) <= within, missing).alias("missing"),
        )
    )
    members = store(members.join(store(held, "within-cores"), ["id", "largest"]), "bounded-members")
    outside = members.where("component != largest").select(
        "value", *[F.col(c).alias(f"other_{c}") for c in ("id", "component", "n", "left", "within", "beyond", "missing")]
    )
    both_missing = F.size(F.array_intersect("missing", "other_missing"))
    inside = F.when(
        F.col("missing").isNotNull() & F.col("other_missing").isNotNull(), F.col("within") - F.size("other_missing") + both_missing
    ).otherwise(F.least("within", "other_within"))
    # similar sets have percent / (100 + percent) of both sizes in common
    room = lambda common: common * (100 + PERCENT) >= (F.col("n") + F.col("other_n")) * PERCENT
    return (
        members.join(outside, "value")
        .where("component != other_component and (component = largest or id < other_id)")
        .where(room(F.least("left", "other_left")) & room(inside + F.least("beyond", "other_beyond")))
        .select(F.least("id", "other_id").alias("a"), F.greatest("id", "other_id").alias("b"))
        .distinct()
    )


def _least_shared_of(size: Column) -> Column:
    """How many of `size` united sketch values similar sets share at least: all but one pair in 1e9 at exactly the limit."""
    return F.element_at(F.array(*[F.lit(least_shared(k, PERCENT / 100)) for k in range(1, SKETCH + 1)]), size)


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        of = lambda end: table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))
        return pairs.join(of("a"), "a").join(of("b"), "b")

    both = with_both(pairs, classes, "sketch")
    union = F.slice(F.sort_array(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union))
    likely = both.where(shared >= _least_shared_of(F.size(union))).select("a", "b")
    full = with_both(likely, sets, "shingles")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    united = F.size("shingles_a") + F.size("shingles_b") - common
    return full.where(common * 100 >= united * PERCENT).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """(id, component) of all ids that have a link; component is the smallest id reachable."""
    ends = links.select(F.col("a").alias("id"), "a").union(links.select(F.col("b").alias("id"), "a")).distinct()
    return connected_components(ends.select("id").distinct(), ends, "id", "a")


def _groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, n_shingles, first): `first` is the smallest row reachable over links.

    A row is named by its id and a hash of its text, so different texts with one id stay apart.
    """
    row_type = f"struct<id:{docs.schema[id_col].dataType.simpleString()},text:bigint>"
    text = F.col(text_col).cast("string")
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("id"), text.alias("text"))
    sketched = store(
        texts.mapInArrow(_sketch_rows, f"id {row_type}, n_shingles bigint, digest binary, sketch array<bigint>"), "sketches"
    )
    classes = store(
        sketched.where("n_shingles > 0 and id.id is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")),
        "text-classes",
    )
    listed = store(_rarest_values(classes), "listed-values")
    compared = store(listed.select("id").distinct(), "compared-ids")
    sets = only_ids(texts, compared, "id").dropDuplicates(["id"]).mapInArrow(_set_rows, f"id {row_type}, shingles array<bigint>")
    sets = store(sets, "shingle-sets")
    links = store(_linked(_central_pairs(listed), classes, sets), "central-links")
    components = store(_components(links), "central-components")
    exact = store(_exact_lists(sets), "exact-lists")
    crossing = store(_linked(_crossing_pairs(exact, components, sets), classes, sets), "crossing-links")
    if not crossing.isEmpty():
        components = _components(links.union(crossing))

    members = classes.select("digest", F.col("id").alias("class_id"))
    return (
        sketched.select("id", "n_shingles", F.when(F.col("id.id").isNotNull(), F.col("digest")).alias("digest"))
        .join(members, "digest", "left")
        .join(components.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select(F.col("id").alias("row"), "n_shingles", F.coalesce("component", "class_id", "id").alias("first"))
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_shingles, component_id, kept) for each row of `docs`.

    n_shingles is the size of the text's shingle set, component_id the smallest id reachable
    over links, kept whether the row is the one of its group that stays.  Words are what white
    space separates, with A-Z as lower case.  A text of one to four words has one shingle, its
    whole sequence.  Texts without words have no shingles and no links.  Different texts that
    share an id are documents of their own; rows with the same id and text are one.  Rows
    without an id link with nothing and are kept.
    """
    return _groups(docs, id_col, text_col).select(
        F.col("row.id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"), F.col("first").eqNullSafe(F.col("row")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the rows that near_duplicate_groups does not keep."""
    copies = _groups(docs, id_col, text_col).where(~F.col("first").eqNullSafe(F.col("row"))).select("row.id", "row.text").distinct()
    copies = small_side(store(copies, "near-copies").toDF("_copy_id", "_copy_text"))
    same = (docs[id_col] == copies["_copy_id"]) & (F.xxhash64(docs[text_col].cast("string")) == copies["_copy_text"])
    return docs.join(copies, same, "left_anti")
