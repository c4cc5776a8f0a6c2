"""Secrets in texts: fixed patterns, and strings that look random to character models.

Two Markov models over pairs of characters are trained on labelled strings: one
on random strings such as keys and tokens, one on ordinary words and
identifiers.  A long string is a secret if the first model explains it far
better than the second (log-likelihood ratio).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of secrets with a fixed form, in the order in which spans at one place are listed, and their least
#: length: of the value after the keyword for `assign`, of the whole match for the others.
PATTERNS: dict[str, tuple[re.Pattern, int]] = {
    "assign": (
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}"), 16),
}

#: Name of the spans that the models find.
RANDOM = "random"

#: Characters that the models tell apart, without case; the last place stands for all others.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
PLACES = len(ALPHABET) + 1

#: Log-likelihood ratio from which a string counts as random; e ** 12 outweighs how rare secrets are among long words.
LEAST_RATIO = 12.0

_LONG = re.compile(r"(?<![\w+/=-])[A-Za-z0-9+/_=-]{16,}(?![\w+/=-])")
_WORDS = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_CODES = np.full(256, PLACES - 1, np.int64)
_CODES[list(ALPHABET.encode())] = _CODES[list(ALPHABET.upper().encode())] = np.arange(PLACES - 1)


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all matches of PATTERNS, by start and then as the kinds are listed; end is exclusive."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, (pattern, least)) in enumerate(PATTERNS.items())
        for m in pattern.finditer(text)
        if len(m[m.lastindex or 0]) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def pairs_of(string: str) -> np.ndarray:
    """Codes of the pairs of neighbouring characters."""
    codes = _CODES[np.frombuffer(string.encode("latin-1", "replace"), np.uint8)]
    return codes[:-1] * PLACES + codes[1:]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(string, random): all long strings of the corpus, labelled by whether they lie in a span of fixed form.

    Labels by rule are weak but plentiful; strings with labels from people can be used in their place.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value in batch.column(0):
                text = value.as_py() or ""
                spans = fixed_spans(text)
                strings = [(m[0], any(a < m.end() and m.start() < b for a, b, _ in spans)) for m in _WORDS.finditer(text)]
                if strings:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*strings, strict=True)], ["string", "random"])

    return docs.select(docs[text_col].cast("string")).mapInArrow(rows, "string string, random boolean")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratio (random over ordinary) of each pair of characters, from (string, random) samples.

    All samples count.  The model has a fixed size, PLACES ** 2.  Unseen pairs count half.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros((2, PLACES**2), np.int64)
        for batch in batches:
            for label in (0, 1):
                strings = batch["string"][batch["random"] == bool(label)]
                if len(strings):
                    seen[label] += np.bincount(np.concatenate([pairs_of(s) for s in strings]), minlength=PLACES**2)
        label, pair = np.nonzero(seen)
        yield pd.DataFrame({"label": label, "pair": pair, "n": seen[label, pair]})

    counts = np.full((2, PLACES, PLACES), 0.5)
    for row in samples.mapInPandas(counted, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n")).collect():
        counts[row["label"]].flat[row["pair"]] += row["n"]
    likely = np.log(counts / counts.sum(axis=2, keepdims=True))
    return (likely[1] - likely[0]).ravel()


def all_spans(text: str, ratios: np.ndarray) -> list[tuple[int, int, str]]:
    """fixed_spans and the random strings that none of them touches, by start."""
    fixed = fixed_spans(text)
    random = [
        (m.start(), m.end(), RANDOM)
        for m in _LONG.finditer(text)
        if ratios[pairs_of(m[0])].sum() >= LEAST_RATIO and not any(a < m.end() and m.start() < b for a, b, _ in fixed)
    ]
    return sorted(fixed + random, key=lambda span: span[0])


def find_secrets(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for each row of `docs`; spans is an array of (start, end, kind) in code points, by start.

    `ratios` comes from `train`.  A text that is empty or missing has no spans.
    """
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(value.as_py() or "", ratios) for value in batch.column(1)]
            spans = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in x] for x in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(kind))], [id_col, "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    spans = "array<struct<start: bigint, end: bigint, kind: string>>"
    return docs.select(id_col, docs[text_col].cast("string")).mapInArrow(rows, f"`{id_col}` {id_type}, spans {spans}")
