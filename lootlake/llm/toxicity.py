"""Toxicity by two language models: one of toxic texts, one of ordinary texts.

Both are Kneser-Ney models of words: what counts is in how many contexts a word
occurs, not how often, so a text that was copied a hundred times teaches no more
than once.  Below both classes lies one count that they share, the contexts of a
word in either.  A rare word is judged by that shared count, and so tells nothing.

The difference of the two log-likelihoods per word is taken over the whole text
and over its most toxic word, as one insult in a thousand words hardly moves the
mean.  A logistic curve, fitted on labelled texts that the models haven't seen,
turns both into a score.

The models are a stored table with a count for each word, so they grow with the samples and
no two words share a count.  It is dealt out in buckets of words.  Texts meet it the same way: many
documents together send each bucket its words once, with the places of the documents that have
them, and get back sums.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from lootlake.llm.common import store
from lootlake.llm.shingle_sets import mixed, word_hashes

#: Contexts of each word that smoothing gives to the shared count.
DISCOUNT = 0.9

#: Wrongly flagged texts that weigh as much as one toxic text let through.
MISSED = 3

#: Different words of documents, and documents, that are sent together.
TOGETHER, MOST_DOCS = 2_000_000, 65_535

#: Samples whose words make one bucket on average.
BUCKET = 4000

#: Differences are counted in steps of this size when the curve is fitted.
STEP = 0.05


class Models(NamedTuple):
    """Both language models: in how many contexts each class has each word."""

    contexts: DataFrame  # (bucket, words, held): 64-bit hashes, and their contexts in ordinary, toxic and all samples
    buckets: int
    totals: list[float]  # contexts in ordinary and toxic samples, what smoothing takes from each, and all with the rare words' share


def word_ratios(held: np.ndarray, totals: list[float]) -> np.ndarray:
    """How much likelier (as a logarithm) the toxic model finds words than the ordinary one; `held` has a row for each."""
    total0, total1, spread0, spread1, total = totals
    shared = (held[:, 2] + 0.5) / (total + 0.5)

    def likely(own: np.ndarray, total: float, spread: float) -> np.ndarray:
        return np.log(np.maximum(own - DISCOUNT, 0) / max(total, 1) + (spread / total if total else 1.0) * shared)

    return likely(held[:, 1], total1, spread1) - likely(held[:, 0], total0, spread0)


def _dealt(words: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each bucket with the places of its words, in order of the words."""
    bucket = (words % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((words, bucket))
    found, starts = np.unique(bucket[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]), strict=True)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch[name][k].as_py() for name in batch.schema.names}


def fit_classes(samples: DataFrame) -> Models:
    """The models of toxic and ordinary texts; `samples` has (text, label), with label 1 for toxic texts, 0 for others.

    All samples count.  A word's context is the word before it, told apart by 32 bits of its hash.
    """
    buckets = max(8, samples.count() // BUCKET)

    def contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(parts: list[np.ndarray]) -> pa.RecordBatch:
            pairs = np.unique(np.concatenate(parts))
            rows = [(b, *(pairs[c][at].tobytes() for c in pairs.dtype.names)) for b, at in _dealt(pairs["word"], buckets)]
            kinds = [pa.int32(), *[pa.binary()] * 3]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["bucket", "words", "before", "classes"])

        parts, size = [], 0
        for batch in batches:
            for text, label in zip(*batch.columns, strict=True):
                found = word_hashes(text.as_py())
                if len(found):
                    pairs = np.empty(len(found), [("word", "<u8"), ("before", "<u4"), ("class", "u1")])
                    pairs["word"], pairs["class"] = found, 1 << label.as_py()
                    pairs["before"] = mixed(np.concatenate([np.zeros(1, np.uint64), found[:-1]])) >> np.uint64(32)
                    parts.append(pairs)
                    size += len(pairs)
                if size > TOGETHER:
                    yield sent(parts)
                    parts, size = [], 0
        if parts:
            yield sent(parts)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, rows in groupby(_rows(batches), lambda row: row["bucket"]):
            columns = zip(*[[np.frombuffer(r[c], t) for c, t in (("words", "<u8"), ("before", "<u4"), ("classes", "u1"))] for r in rows], strict=True)
            word, before, classes = map(np.concatenate, columns)
            order = np.lexsort((before, word))
            word, before, classes = word[order], before[order], classes[order]
            first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])]))
            classes, word = np.bitwise_or.reduceat(classes, first), word[first]
            words, starts = np.unique(word, return_index=True)
            held = np.stack([np.add.reduceat(x.astype(np.int64), starts) for x in (classes & 1, classes >> 1, np.ones_like(classes))], axis=1)
            sums = [*held[:, :2].sum(0), *np.minimum(held[:, :2], DISCOUNT).sum(0), (held[:, 2] + 0.5).sum()]
            columns = [pa.array([bucket], pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (words, held)), pa.array([list(map(float, sums))])]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "words", "held", "sums"])

    pairs = samples.select("text", F.col("label").cast("int")).mapInArrow(contexts, "bucket int, words binary, before binary, classes binary")
    dealt = pairs.repartition("bucket").sortWithinPartitions("bucket")
    found = store(dealt.mapInArrow(counted, "bucket int, words binary, held binary, sums array<double>"), "word-contexts")
    totals = found.agg(*[F.coalesce(F.sum(F.get("sums", F.lit(k))), F.lit(0.0)) for k in range(5)]).first()
    return Models(found.select("bucket", "words", "held"), buckets, list(totals))


def with_evidence(docs: DataFrame, models: Models, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mean, peak): mean and highest log-likelihood ratio over the words of each whole text; 0 without words."""
    id_type = docs.schema[id_col].dataType.simpleString()
    buckets, totals = models.buckets, models.totals

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def together(number: int, ids: list, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            size = [len(w) for w, _ in found]
            word, times = (np.concatenate(x) for x in zip(*found, strict=True))
            place = np.repeat(np.arange(len(found), dtype="<u2"), size)
            rows = [(b, word[at].tobytes(), place[at].tobytes(), times[at].astype("<u4").tobytes(), None, None) for b, at in _dealt(word, buckets)]
            total = np.array([t.sum() for _, t in found], "<i8").tobytes()
            rows.append((number % buckets, None, None, None, pa.concat_arrays(ids), total))
            kinds = [pa.int32(), *[pa.binary()] * 3, pa.list_(ids[0].type), pa.binary()]
            columns = [[r[k] for r in rows] for k in range(6)]
            columns[4] = [None if x is None else x.to_pylist() for x in columns[4]]
            columns = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
            columns.append(pa.array([number] * len(rows), pa.int64()))
            return pa.RecordBatch.from_arrays(columns, ["bucket", "words", "places", "times", "ids", "total", "batch"])

        ids, found, size, number = [], [], 0, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                number = part["part"][0].as_py() << 32 if number is None else number
                ids.append(part["id"])
                found += [np.unique(word_hashes(text.as_py()), return_counts=True) for text in part["text"]]
                size += sum(len(w) for w, _ in found[-part.num_rows :])
                if size > TOGETHER or len(found) > MOST_DOCS - 256:
                    yield together(number, ids, found)
                    ids, found, size, number = [], [], 0, number + 1
        if found:
            yield together(number, ids, found)

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum and highest ratio of a bucket's words in each document of a batch; the models' row of a bucket comes first."""
        unseen = float(word_ratios(np.zeros((1, 3)), totals)[0])
        for _, rows in groupby(_rows(batches), lambda row: row["bucket"]):
            known, ratios = np.empty(0, np.uint64), np.array([unseen])
            for row in rows:
                if row["held"] is not None:
                    known = np.frombuffer(row["words"], "<u8")
                    ratios = np.append(word_ratios(np.frombuffer(row["held"], "<i8").reshape(-1, 3), totals), unseen)
                    continue
                sums = peaks = None
                if row["words"] is not None:
                    word, place, times = (np.frombuffer(row[c], t) for c, t in (("words", "<u8"), ("places", "<u2"), ("times", "<u4")))
                    at = np.searchsorted(known, word)
                    at[at == len(known)] = -1
                    ratio = ratios[np.where(known[at] == word, at, -1)] if len(known) else np.full(len(word), unseen)
                    sums = np.bincount(place, ratio * times).astype("<f4").tobytes()
                    highest = np.full(int(place.max()) + 1, -np.inf, "<f4")
                    np.maximum.at(highest, place, ratio.astype("<f4"))
                    peaks = highest.tobytes()
                columns = [pa.array([row["batch"]], pa.int64()), *(pa.array([x], pa.binary()) for x in (sums, peaks, row["total"]))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([row["ids"]], ids_kind)], ["batch", "sums", "peaks", "total", "ids"])

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda row: row["batch"]):
            row = next(rows)  # the one with the ids
            total = np.frombuffer(row["total"], "<i8")
            mean, peak = np.zeros(len(total)), np.full(len(total), -np.inf)
            for part in rows:
                sums, peaks = (np.frombuffer(part[c], "<f4") for c in ("sums", "peaks"))
                mean[: len(sums)] += sums
                peak[: len(peaks)] = np.maximum(peak[: len(peaks)], peaks)
            columns = [pa.array(row["ids"], ids_kind.value_type), pa.array(mean / np.maximum(total, 1)), pa.array(np.where(total > 0, peak, 0.0))]
            yield pa.RecordBatch.from_arrays(columns, [id_col, "mean", "peak"])

    ids_kind = pa.list_(to_arrow_type(docs.schema[id_col].dataType))
    texts = docs.select(F.spark_partition_id().alias("part"), F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    asked = texts.mapInArrow(words, f"bucket int, words binary, places binary, times binary, ids array<{id_type}>, total binary, batch bigint")
    met = asked.unionByName(models.contexts, allowMissingColumns=True).repartition("bucket")
    met = met.sortWithinPartitions("bucket", F.col("held").isNull())
    found = met.mapInArrow(judged, f"batch bigint, sums binary, peaks binary, total binary, ids array<{id_type}>")
    return found.repartition("batch").sortWithinPartitions("batch", F.col("total").isNull()).mapInArrow(summed, f"{id_col} {id_type}, mean double, peak double")


def fit_curve(evidence: DataFrame) -> tuple[float, float, float]:
    """Constant, weight of `mean` and weight of `peak` of the logistic curve that fits (mean, peak, label) best.

    Rows are counted in steps of STEP, so any number of them can be fitted.
    """
    steps = [F.round(F.col(c) / STEP).cast("long").alias(c) for c in ("mean", "peak")]
    found = evidence.groupBy(*steps, "label").count().toPandas()
    inputs = np.stack([np.ones(len(found)), found["mean"] * STEP, found["peak"] * STEP])
    label, beta = found["label"].to_numpy(), np.zeros(3)
    weight = found["count"].to_numpy() * np.where(label == 1, MISSED, 1)
    for _ in range(100):  # Newton steps; the pull towards 0 keeps the curve finite where the classes don't overlap
        p = 1 / (1 + np.exp(-np.clip(beta @ inputs, -30, 30)))
        slope = inputs @ (weight * (label - p)) - 0.01 * beta
        curvature = (inputs * (weight * p * (1 - p))) @ inputs.T + 0.01 * np.eye(3)
        beta += np.clip(np.linalg.solve(curvature, slope), -1, 1)
    return tuple(beta.tolist())


def toxicity_scores(
    docs: DataFrame, samples: DataFrame, unseen: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, score) of each row of `docs`; score is from 0 to 1, from 0.5 on toxic is likelier.

    `samples` (text, label) teach the models, `unseen` (text, label) the curve.  Missing texts
    score as empty ones.
    """
    models = fit_classes(samples)
    constant, of_mean, of_peak = fit_curve(with_evidence(unseen, models, "label"))
    score = 1 / (1 + F.exp(-(constant + of_mean * F.col("mean") + of_peak * F.col("peak"))))
    return with_evidence(docs, models, id_col, text_col).select(id_col, score.alias("score"))
