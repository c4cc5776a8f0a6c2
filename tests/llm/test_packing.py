"""Packing of documents into sequences; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lootlake.llm import packing

LENGTH = 128


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        return file.read()


def documents(spark, rows):
    """Documents in four partitions, with columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, source string, start int, id string").repartition(4)


def ids_of(found: bytes) -> list[int]:
    return np.frombuffer(found, "<u4").tolist()


def test_every_token_is_packed_once_and_sequences_have_the_mix(spark, tokenizer):
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "é ü\x1cx don't", "<|endoftext|> a<|endoftext|>b", "\U0001f600 Ça", "long " * 3000, "same", "same"]
    texts = odd + [" ".join(rng.choice(["red", "Blue", "green,", "12x"]) for _ in range(rng.randrange(1, 90))) for _ in range(400)]
    rows = [(k if k else None, t, "a" if k % 3 else "b" if k % 2 else None) for k, t in enumerate(texts)]
    rows.append((7, "another text of an id", "a"))
    queued = packing.tokenised(documents(spark, rows), tokenizer)
    found = packing.pack(queued, length=LENGTH)
    pieces = found.collect()

    reader = Tokenizer.from_str(tokenizer)
    expected = defaultdict(list)
    for doc, text, _ in rows:
        expected[doc].append([*reader.encode(text or "", add_special_tokens=False).ids, 1])
    packed = defaultdict(dict)
    for p in pieces:
        for k, token in enumerate(ids_of(p["ids"])):
            packed[p["id"], p["doc_tokens"]][p["start"] + k] = token
    assert {k: [v[i] for i in range(len(v))] for k, v in packed.items()} == {(d, len(t)): t for d, found in expected.items() for t in found}
    assert sum(len(p["ids"]) for p in pieces) == 4 * sum(len(t) for found in expected.values() for t in found)

    whole = {r["sequence_id"]: r for r in packing.sequences(found, LENGTH, pad_id=9).collect()}
    assert sorted(whole) == list(range(len(whole)))
    assert all(r["tokens"] == LENGTH for k, r in whole.items() if k < len(whole) - 1)
    last = whole[len(whole) - 1]
    assert len(ids_of(last["ids"])) == LENGTH and set(ids_of(last["ids"])[last["tokens"] :]) <= {9}

    size, total = defaultdict(int), 0
    for r in queued.collect():
        size[r["source"]] += r["tokens"]
        total += r["tokens"]
    sources = {(d, len(ids)): s for (d, t, s) in rows for ids in [[*reader.encode(t or "", add_special_tokens=False).ids, 1]]}
    taken = defaultdict(int)
    for p in pieces:
        taken[p["sequence_id"], sources[p["id"], p["doc_tokens"]]] += len(p["ids"]) // 4
    for k in range(len(whole) - 1):
        for source, tokens in size.items():
            assert abs(taken[k, source] - LENGTH * tokens / total) < 2


def test_no_documents_fill_no_sequence(spark, tokenizer):
    assert packing.pack(packing.tokenised(documents(spark, []), tokenizer)).count() == 0


@pytest.mark.parametrize("weights", [[5000, 3333, 77, 5], [1, 1, 1, 1], [1, 2, 30, 400]])
def test_queues_keep_to_their_shares(weights):
    queues = np.array([5000, 3333, 77, 5])
    total = int(queues.sum())
    turns = packing.take_turns(queues, weights, [min(100, total - s) for s in range(0, total, 100)])
    assert turns.min() >= 0 and turns.sum(0).tolist() == queues.tolist()
    assert turns.sum(1).tolist() == [min(100, total - s) for s in range(0, total, 100)]
    share = np.array(weights) / sum(weights)
    before = np.cumsum(turns, axis=0)
    full = int((before < queues).all(axis=1).sum())  # sequences before the first queue ends
    for k in range(full):
        assert (abs(before[k] - (k + 1) * 100 * share) < 1.01).all()


def test_pieces_agree_across_blocks(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 3)
    queues = [1000, 501, 9]
    blocks = packing.Blocks(queues, queues, 32)
    places = sorted((s, o, b - a) for q, n in enumerate(queues) for a, b, s, o in blocks.pieces(q, 0, n))
    at = 0
    for sequence, offset, length in places:
        assert sequence * 32 + offset == at
        at += length
    assert at == sum(queues)
    assert [p for a in range(0, 1000, 7) for p in blocks.pieces(0, a, min(a + 7, 1000))][-1][1] == 1000
