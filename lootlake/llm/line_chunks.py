"""Removal of blocks of lines that occur elsewhere in the corpus.

A block is two lines or more; blank lines don't count as lines, but go with the
line before them.  Every pair of neighbouring lines is looked up in the whole
corpus.  The occurrence with the smallest id and position stays, and the lines
of all others are removed.  As a repeated block consists of repeated pairs, it
goes from its first line to its last, whatever stands around it, and a line
that only this text has is in no such pair.  64-bit hashes only find
candidates; pairs are the same if their SHA-256 digests are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootlake.llm.common import WHITE_SPACE, free_name, let, small_side, store


def line_chunks(text: Column) -> Column:
    """The text as an array of lines, each with the blank lines after it; joined by line feeds they give the text again."""
    return F.split(text, r"\n(?=[\x20\x09\x0B-\x0D]*[^\x20\x09-\x0D])")


def _line_pairs(text: Column, exact: bool) -> Column:
    """For each two neighbouring lines, their 64-bit hash, or with `exact` (position, digest, sha)."""

    def pair(lines: Column, i: Column) -> Column:
        both = F.concat_ws("\n", F.get(lines, i), F.rtrim(F.get(lines, i + 1), F.lit(WHITE_SPACE)))
        if not exact:
            return F.xxhash64(both)
        return let(both, lambda b: F.struct(i.alias("position"), F.xxhash64(b).alias("digest"), F.sha2(b, 256).alias("sha")))

    return let(line_chunks(text), lambda lines: F.transform(F.sequence(F.lit(0), F.size(lines) - 2), lambda i: pair(lines, i)))


def repeated_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_hash, blocks): for each text with blocks to remove, their (start, end, first_id) in line_chunks, in order.

    first_id is the document where the lines stand first.  Texts that share an id are told apart
    by text_hash.  Rows without an id or a text take no part.
    """
    text = F.col(text_col)
    texts = docs.where(F.col(id_col).isNotNull() & text.contains("\n")).where(F.size(line_chunks(text)) > 1)
    digests = texts.select(F.explode(_line_pairs(text, exact=False)).alias("digest"))
    frequent = store(digests.groupBy("digest").count().where("count > 1").select("digest"), "line-pair-digests")
    pairs = texts.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), F.inline(_line_pairs(text, exact=True)))
    candidates = store(pairs.join(small_side(frequent), "digest").drop("digest"), "line-pairs")
    place = F.struct("id", "text_hash", "position")
    firsts = store(candidates.groupBy("sha").agg(F.min(place).alias("first")), "first-line-pairs")
    in_text = Window.partitionBy("id", "text_hash").orderBy("position")
    before = lambda c: F.lag(c).over(in_text)
    goes_on = (
        (before("position") + 1 == F.col("position"))
        & (before("first.id") == F.col("first.id"))
        & (before("first.text_hash") == F.col("first.text_hash"))
        & (before("first.position") + 1 == F.col("first.position"))
    )
    found = F.struct(F.min("position").alias("start"), (F.max("position") + 2).alias("end"), F.min("first.id").alias("first_id"))
    blocks = (
        candidates.join(small_side(firsts), "sha")
        .where(place != F.col("first"))
        .select("id", "text_hash", "position", "first")
        .distinct()
        .withColumn("opens", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
        .withColumn("block", F.sum("opens").over(in_text))
        .groupBy("id", "text_hash", "block")
        .agg(found.alias("found"))
        .groupBy("id", "text_hash")
        .agg(F.sort_array(F.collect_list("found")).alias("found"))
    )
    # Blocks from different places can share a line; it counts for the first of them.
    apart = lambda all_: F.transform(
        all_,
        lambda b, k: F.struct(F.greatest(b["start"], F.get(all_, k - 1)["end"]).alias("start"), b["end"].alias("end"), b["first_id"].alias("first_id")),
    )
    return store(blocks.select("id", "text_hash", let(F.col("found"), apart).alias("blocks")), "blocks-to-cut")


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, position, chunk, first_id): blocks of lines to remove, and the document where they stand first.

    position counts the lines before the block that aren't blank.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    part = lambda lines: lambda b: F.struct(
        b["start"].alias("position"), F.array_join(F.slice(lines, b["start"] + 1, b["end"] - b["start"]), "\n").alias("chunk"), b["first_id"].alias("first_id")
    )
    blocks = let(line_chunks(F.col("text")), lambda lines: F.transform("blocks", part(lines)))
    return texts.join(small_side(repeated_blocks(docs, id_col, text_col)), ["id", "text_hash"]).select("id", F.inline(blocks)).distinct()


def drop_repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with repeated blocks of lines cut from their texts; all rows and columns stay.

    A document whose every line is kept elsewhere has an empty text afterwards.
    """
    cut, found, same = free_name(docs, "cut"), free_name(docs, "cut_id"), free_name(docs, "cut_hash")
    blocks = repeated_blocks(docs, id_col, text_col).toDF(found, same, cut)
    stays = lambda line, k: ~F.exists(F.col(cut), lambda b: (b["start"] <= k) & (k < b["end"]))
    text = F.array_join(F.filter(line_chunks(F.col(text_col)), stays), "\n")
    return (
        docs.join(small_side(blocks), (docs[id_col] == F.col(found)) & (F.xxhash64(docs[text_col]) == F.col(same)), "left")
        .withColumn(text_col, F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(text))
        .select(*[docs[c] if c != text_col else F.col(c) for c in docs.columns])
    )
