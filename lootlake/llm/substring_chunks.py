"""Removal of passages that occur elsewhere in the corpus, wherever they start.

A gear hash rolls over the bytes of a text: it sums table values of the last 16
bytes, each shifted by its age.  A chunk ends where the hash falls below a
limit.  As that depends on 16 bytes alone, a passage is cut alike in each
document, whatever was inserted before it.  What is compared are windows: chunks
in a row that together have at least 150 bytes, and no more chunks than that
takes.  They are deduplicated by digest: the occurrence with the smallest id and
position stays.  So whatever is removed belongs to a passage of that length that
stands elsewhere as a whole; shorter ones are phrases that texts share by chance
or habit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootlake.llm.common import let, small_side, store
from lootlake.llm.shingle_sets import PIECE, mixed

#: Bytes that decide a cut.
WINDOW = 16

#: Mean length of a chunk in bytes.
MEAN_CHUNK = 24

#: Least length of a repeated passage in bytes.
LEAST_SPAN = 150

#: Base of the polynomials that windows are hashed by; odd, so that it has an inverse.
FACTOR = 0xD6E8FEB86659FD93

#: One random 64-bit value for each byte.
GEAR = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Ends (exclusive) of the chunks of an array of bytes; the last is its length."""
    cuts = []
    for start in range(0, len(data), PIECE):
        before = min(start, WINDOW - 1)
        gear = GEAR[data[start - before : start + PIECE]]
        span = 1
        while span < WINDOW:  # sums over 2, 4, 8 and then 16 bytes
            gear[span:] = gear[span:] + (gear[:-span] << np.uint64(span))
            span *= 2
        low = mixed(gear) < np.uint64(2**64 // MEAN_CHUNK)
        cuts.append(np.flatnonzero(low[before:]) + start + 1)
    ends = np.concatenate([np.empty(0, np.int64), *cuts])
    ends = ends[ends < len(data)]
    whole = (data[ends] & 0xC0) != 0x80  # never inside a character
    return np.append(ends[whole], len(data))


def _digests(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each chunk, from the sum of its bytes' table values, each scaled by its place."""
    starts = np.concatenate([[0], ends[:-1]])
    place = (np.arange(len(data)) - np.repeat(starts, ends - starts)).astype(np.uint64)
    return mixed(np.add.reduceat(mixed(GEAR[data] + place), starts))


def windows(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last chunk of each window: the shortest from each chunk on, and the shortest up to each chunk.

    Both are needed to cover a passage from its first chunk to its last.
    """
    every = np.arange(len(ends))
    last = np.searchsorted(ends, starts + LEAST_SPAN)
    first = np.searchsorted(starts, ends - LEAST_SPAN, side="right") - 1
    onward = last < len(ends)
    upto = first >= 0
    upto[upto] = last[first[upto]] != every[upto]  # the others are there already
    return np.concatenate([every[onward], first[upto]]), np.concatenate([last[onward], every[upto]])


def _window_digests(digests: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the chunks from `first` to `last`: differences of a running polynomial, moved to a common place."""
    power = lambda base: np.cumprod(np.where(np.arange(len(digests)) > 0, np.uint64(base), np.uint64(1)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(digests * power(FACTOR))])
    return mixed((sums[last + 1] - sums[first]) * power(pow(FACTOR, -1, 2**64))[first])


def _window_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "end", "digest"]
    for batch in batches:
        for row in range(batch.num_rows):
            data = np.frombuffer(batch.column(1)[row].as_buffer(), np.uint8)
            if not len(data):
                continue
            ends = chunk_ends(data)
            starts = np.concatenate([[0], ends[:-1]])
            first, last = windows(starts, ends)
            if not len(first):
                continue
            ids = pa.array(np.zeros(len(first), np.int32))
            columns = [
                pa.DictionaryArray.from_arrays(ids, batch.column(0).slice(row, 1)).dictionary_decode(),
                pa.array(starts[first], pa.int64()),
                pa.array(ends[last], pa.int64()),
                pa.array(_window_digests(_digests(data, ends), first, last).view(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, start, end, first_id): repeated spans in bytes of UTF-8, and a document that keeps text of each.

    Repeated passages that overlap or touch are one span, also if they stand in different documents.
    Different texts that share an id are told apart by text_hash; rows with the same id and text
    are one document.  Rows without an id or text take no part.
    """
    id_type = f"struct<id:{docs.schema[id_col].dataType.simpleString()},text:bigint>"
    row = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(row.alias("id"), F.col(text_col).cast("binary"))
    digests = texts.mapInArrow(lambda batches: (b.select(["digest"]) for b in _window_rows(batches)), "digest bigint")
    repeated = store(digests.groupBy("digest").count().where("count > 1").select("digest"), "repeated-windows")
    found = texts.mapInArrow(_window_rows, f"id {id_type}, start bigint, end bigint, digest bigint")
    found = store(found.join(small_side(repeated), "digest"), "windows-in-texts")
    place = F.struct("id", "start")
    firsts = store(found.groupBy("digest").agg(F.min(place).alias("first")), "first-windows")
    copies = found.join(small_side(firsts), "digest").where(place != F.col("first"))
    in_text = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.select("id", "start", "end", F.col("first.id.id").alias("first_id"))
        .distinct()
        .withColumn("opens", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int"))
        .withColumn("span", F.sum("opens").over(in_text))
        .groupBy("id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id"))
        .select("id.id", F.col("id.text").alias("text_hash"), "start", "end", "first_id")
    )


def trimmed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, removed) for each document that has repeated spans; text is what is left of it.

    removed lists the spans in order, as repeated_spans has them.  Documents without such spans
    are in no row.
    """
    spans = repeated_spans(docs, id_col, text_col).groupBy("id", "text_hash")
    removed = store(spans.agg(F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("removed")), "spans-to-cut")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def rest(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), F.col("removed.end"))
        ends = F.concat(F.col("removed.start"), F.array(F.length(data).cast("long")))
        part = lambda a, b: F.decode(F.substring(data, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8")
        return F.array_join(F.zip_with(starts, ends, part), "")

    return texts.join(small_side(removed), ["id", "text_hash"]).select(
        F.col("id").alias(id_col), let(F.col("text").cast("binary"), rest).alias(text_col), "removed"
    )
