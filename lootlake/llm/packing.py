"""Packs documents into sequences of equal length, each with the same mix of sources.

The documents of a source form a queue.  A sequence takes tokens from all queues in turn.  In each
round a queue is owed its share of the sequence; it gives whole tokens, and what it still owes or has
given too much is carried to the next sequence (deficit round-robin).  So every sequence
holds the target mix, to the token, and no queue falls behind.

The same turns first deal the queues out to blocks of sequences, which carries deficits
between blocks.  A block's sequences then follow from what it was dealt, so each task
works out the blocks that its documents fall into, and documents are never shuffled or sorted.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootlake.llm.common import small_side, store

#: Tokens of a sequence.
LENGTH = 2048

#: Sequences of a block; more where there would be over MOST_BLOCKS blocks.
BLOCK = 4096
MOST_BLOCKS = 10_000

#: Marks that may end a word, and start none of their own kind of token.
MARKS = b".,;:!?*$%&#()"

#: Words whose tokens a process remembers.
REMEMBERED = 1_000_000


class WordTokens:
    """Token ids (little-endian, 32 bits) of texts, word by word, each word once while it is remembered.

    No token crosses white space, nor the border between letters and the marks that end a word.
    """

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(tokenizer)["model"].get("end_of_word_suffix")
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        known, alone, parts, letters = self.known, set(), [], set()
        for word in words:
            stem = word.rstrip(MARKS).lower()
            if stem.isalpha() or stem.decode().lower().isalpha():
                parts.append((word, stem, word[len(stem) :]))
                if stem not in known:
                    letters.add(stem)
            else:
                alone.add(word)
        queue = list(letters)
        for at in range(0, len(queue), 500):  # together they take half the time
            some = queue[at : at + 500]
            ids = self.ids(b" ".join(some).decode())
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(some):
                found = ids.tobytes()
                known.update(zip(some, [found[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
            else:
                alone.update(some)
        alone.update({marks for _, _, marks in parts if marks not in known})
        for word in alone:
            known[word] = self.ids(word.decode()).tobytes()
        for word, stem, marks in parts:
            known[word] = known[stem] + known[marks]

    def of(self, texts: Iterable[str | None]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        words = [(text or "").encode().split() for text in texts]
        ids = [list(map(self.known.get, found)) for found in words]
        new = [[k for k, known in enumerate(found) if known is None] for found in ids]
        self.learn({found[k] for found, places in zip(words, new, strict=True) for k in places})
        for found, known, places in zip(words, ids, new, strict=True):
            for k in places:
                known[k] = self.known[found[k]]
        return [b"".join(known) for known in ids]


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The word tokens that this process has found so far."""
    return WordTokens(tokenizer)


def take_turns(queues: Sequence[int], weights: Sequence[float], sizes: Iterable[int]) -> np.ndarray:
    """Tokens that each queue (column) gives to each of the sequences (rows) with `sizes` tokens.

    As long as it has tokens, a queue is less than one token from its share by weight of all
    sequences so far; the others share what an empty queue can't give.
    """
    left, weights = np.array(queues, np.int64), np.array(weights, float)
    owed, turns = np.zeros(len(left)), []
    for size in sizes:
        share = weights * (left > 0)
        owed += (size + owed[left == 0].sum()) * share / max(share.sum(), 1e-300)  # what empty queues owe passes to the others
        owed[left == 0] = 0
        given = np.clip(np.floor(owed), 0, left).astype(np.int64)
        while (rest := size - int(given.sum())) and (given < left).any():
            free = np.flatnonzero(given < left)
            if rest > len(free):  # an empty queue's part
                part = np.minimum(left[free] - given[free], (rest * weights[free] / weights[free].sum()).astype(np.int64))
                given[free] += part
                if part.any():
                    continue
            given[free[np.argsort(given[free] - owed[free], kind="stable")][:rest]] += 1  # to those that owe most
        left -= given
        owed -= given
        turns.append(given)
    return np.array(turns, np.int64).reshape(len(turns), len(left))


class Blocks:
    """Where each token of each queue goes: block by block, worked out where it is needed."""

    def __init__(self, queues: Sequence[int], weights: Sequence[float], length: int):
        total = sum(queues)
        self.length, self.weights = length, weights
        self.sequences = max(BLOCK, -(-total // (length * MOST_BLOCKS)))
        size = self.sequences * length
        self.dealt = take_turns(queues, weights, [min(size, total - start) for start in range(0, total, size)])
        self.ends = np.cumsum(self.dealt, axis=0)
        self.kept: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def inside(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For each queue and sequence of a block: the queue's tokens before it in the block, and its place in the sequence."""
        if block not in self.kept:
            if len(self.kept) > 8:
                self.kept.clear()
            dealt = self.dealt[block]
            total = int(dealt.sum())
            turns = take_turns(dealt, dealt, [min(self.length, total - start) for start in range(0, total, self.length)])
            before = np.concatenate([np.zeros((1, len(dealt)), np.int64), np.cumsum(turns, axis=0)])
            self.kept[block] = np.ascontiguousarray(before.T), np.ascontiguousarray((np.cumsum(turns, axis=1) - turns).T)
        return self.kept[block]

    def pieces(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """(start, end, sequence, offset) of the pieces into which a queue's tokens from start to end are cut."""
        while start < end:
            block = int(np.searchsorted(self.ends[:, queue], start, side="right"))
            first = int(self.ends[block, queue] - self.dealt[block, queue])
            before, places = (table[queue] for table in self.inside(block))
            upto = min(end, int(self.ends[block, queue]))
            k = int(np.searchsorted(before, start - first, side="right")) - 1
            while start < upto:
                stop = min(upto, first + int(before[k + 1]))
                if stop > start:
                    yield start, stop, block * self.sequences + k, int(places[k]) + start - first - int(before[k])
                start, k = max(start, stop), k + 1


def tokenised(
    docs: DataFrame, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"
) -> DataFrame:
    """(id, source, part, start, tokens, ids) of each row, stored: its token ids and `end_id`, and its place in a queue.

    `tokenizer` is the content of a tokenizers file.  A queue is a source's documents in one part;
    `start` counts the tokens before this one.  Missing texts have only `end_id`.
    """
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, before = word_tokens(tokenizer), {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [found + end for found in words.of(part["text"].to_pylist())]
                starts = []
                for source, found in zip(part["source"].to_pylist(), ids, strict=True):
                    starts.append(before.get(source, 0))
                    before[source] = starts[-1] + len(found) // 4
                columns = [*(part[c] for c in ("id", "source", "part")), pa.array(starts, pa.int64())]
                columns += [pa.array([len(found) // 4 for found in ids], pa.int64()), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "source", "part", "start", "tokens", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    columns = [F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text")]
    found = docs.select(*columns, F.spark_partition_id().alias("part")).mapInArrow(
        rows, f"id {id_type}, source string, part int, start bigint, tokens bigint, ids binary"
    )
    return store(found, "document-tokens")


def pack(queued: DataFrame, weights: Mapping[str | None, float] | None = None, length: int = LENGTH) -> DataFrame:
    """(id, start, ids, doc_tokens, sequence_id, offset) of the pieces that fill all sequences.

    `queued` comes from `tokenised`.  All tokens are packed, each once, and only the last sequence may
    be shorter than `length`.  Without `weights`, every sequence has the sources in the proportions of the
    whole; with them (above 0, one for each source), in theirs, as long as no source runs out.  `ids` holds little-endian
    32-bit token ids.  Rows that share an id or have none are packed one by one.
    """
    parts = queued.groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
    upto = Window.partitionBy("source").orderBy("part")  # a row for each part
    before = store(
        parts.select(F.col("source").alias("of_source"), F.col("part").alias("of_part"), (F.sum("tokens").over(upto) - F.col("tokens")).alias("before")),
        "queue-parts",
    )
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}  # few sources
    sources = sorted(totals, key=lambda s: (s is None, s or ""))
    queues = [totals[s] for s in sources]
    blocks = Blocks(queues, [weights[s] for s in sources] if weights else queues, length)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = {source: k for k, source in enumerate(sources)}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                found, of = [], []
                for k, (source, start, tokens, ids) in enumerate(zip(*(part[c].to_pylist() for c in ("source", "start", "tokens", "ids")), strict=True)):
                    for first, stop, sequence, offset in blocks.pieces(queue[source], start, start + tokens):
                        found.append((first - start, ids[4 * (first - start) : 4 * (stop - start)], tokens, sequence, offset))
                        of.append(k)
                kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(of)), *columns], ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    same = queued["source"].eqNullSafe(F.col("of_source")) & (queued["part"] == F.col("of_part"))
    placed = queued.join(small_side(before), same).select("id", "source", (F.col("start") + F.col("before")).alias("start"), "tokens", "ids")
    id_type = queued.schema["id"].dataType.simpleString()
    return placed.mapInArrow(rows, f"id {id_type}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def sequences(pieces: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """(sequence_id, tokens, ids) from the pieces of `pack`: whole sequences, the last one padded to `length`."""
    joined = F.aggregate(F.sort_array(F.collect_list(F.struct("offset", "ids"))), F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    padding = np.full(length, pad_id, "<u4").tobytes()
    return (
        pieces.groupBy("sequence_id")
        .agg(joined.alias("ids"))
        .select("sequence_id", (F.octet_length("ids") / 4).cast("long").alias("tokens"), F.substring(F.concat("ids", F.lit(padding)), 1, 4 * length).alias("ids"))
    )
