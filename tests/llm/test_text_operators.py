"""The text operators against brute-force versions on small rows; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lootlake.llm import (
    chat_format,
    decontamination,
    line_chunks,
    mixing,
    near_duplicates,
    pseudonyms,
    quality_cascade,
    secret_scan,
    substring_chunks,
    toxicity,
)
from lootlake.llm.shingle_sets import word_hashes

WORDS = [a + b + c for a in ("ka", "lo", "mi", "su") for b in ("ra", "te", "no", "pi") for c in ("n", "s", "l", "")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def edited(rng: random.Random, text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
    return " ".join(words)


def table(spark, texts):
    """Documents with columns whose names the operators use inside."""
    rows = [(k, t, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, digest int")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    base = prose(rng, 120)
    odd = [None, "", "  \n\t ", "one", "One", "two words", "éè \U0001f600 x", prose(rng, 30000), "same " * 500, "a\n" * 60]
    near = [edited(rng, base, rng.randrange(7)) for _ in range(60)]
    return [*odd, base, base, *near, *(prose(rng, rng.randrange(3, 90)) for _ in range(30))]


def test_near_duplicates_equal_all_pairs(spark, texts):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = near_duplicates.near_duplicate_groups(table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        k: (len(sets[k]), group[k], group[k] == k) for k in range(len(texts))
    }
    assert len({g for g in group[10:72]}) < 62  # the near copies do form groups


def test_different_texts_with_one_id_are_kept_apart(spark):
    rng = random.Random(13)
    a, b, c = (prose(rng, 80) for _ in range(3))
    rows = [(1, a), (2, a), (2, b), (3, edited(rng, b, 1)), (3, c), (3, c), (None, a)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert Counter(left) == Counter([(1, a), (2, b), (3, c), (3, c), (None, a)])
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in groups) == Counter([(1, 1), (2, 1), (2, 2), (3, 2), (3, 3), (3, 3), (None, None)])

    own = prose(rng, 120)
    docs = spark.createDataFrame([(1, f"{c} {a}"), (2, f"{b} {a}"), (2, own)], "doc_id long, text string")
    trimmed = substring_chunks.trimmed_documents(docs).collect()
    assert [r["doc_id"] for r in trimmed] == [2] and trimmed[0]["text"].startswith(b)


def test_near_copies_give_few_candidates(spark, monkeypatch):
    """Copies that differ from the original by about as much as links allow: pairs stay in proportion to the copies."""
    rng, counts = random.Random(14), []
    compare = near_duplicates._linked

    def counted(pairs, classes, sets):
        counts[-1] += pairs.count()
        return compare(pairs, classes, sets)

    monkeypatch.setattr(near_duplicates, "_linked", counted)
    base = prose(rng, 150)
    copies = [edited(rng, base, rng.randrange(1, 7)) for _ in range(800)]
    for n in (400, 800):
        counts.append(0)
        near_duplicates.near_duplicate_groups(table(spark, copies[:n])).count()
    assert counts[1] < 2.6 * counts[0]


def test_text_counts_equal_python(spark, texts):
    rows = quality_cascade.with_text_counts(table(spark, texts)).collect()
    for row in rows:
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(repeated)


def test_cascade_order_changes_no_verdict(spark, texts):
    docs = table(spark, texts)
    rules = quality_cascade.length_rules() + quality_cascade.surface_rules()
    ranked = quality_cascade.rank_rules(docs, rules)
    assert sorted(r.name for r in ranked) == sorted(r.name for r in rules)
    kept = [{r["doc_id"] for r in quality_cascade.keep_prose(docs, x).collect()} for x in (rules, rules[::-1])]
    assert kept[0] == kept[1] and 7 in kept[0] and not kept[0] & {0, 1, 8}


def test_line_chunks_join_to_the_text(spark, texts):
    docs = table(spark, texts).where("text is not null")
    assert docs.where(F.array_join(line_chunks.line_chunks(F.col("text")), "\n") != F.col("text")).count() == 0


def test_repeated_blocks_of_lines_stay_once(spark):
    rng = random.Random(1)
    lines = lambda n: [prose(rng, 8) for _ in range(n)]
    block = lines(30)
    own = [lines(12) for _ in range(20)]
    docs = table(spark, [None, "", *("\n".join([*o[:5], *block, *o[5:]]) for o in own)])
    left = {r["doc_id"]: r["text"] for r in line_chunks.drop_repeated_chunks(docs).collect()}
    assert left[0] is None and left[1] == "" and len(left) == 22
    assert left[2] == "\n".join([*own[0][:5], *block, *own[0][5:]])
    for k, o in enumerate(own[1:], 3):
        rest = left[k].split("\n")
        assert set(o) <= set(rest)  # what only this document has stays
        assert len(set(block) & set(rest)) <= 15


def test_short_blocks_of_lines_are_cut_from_end_to_end(spark):
    rng = random.Random(11)
    lines = lambda n: [prose(rng, 8) for _ in range(n)]
    blocks = [lines(n) for n in (2, 3, 4, 5, 9) for _ in range(4)]
    around = [(lines(3), lines(3)) for _ in range(2 * len(blocks))]
    single = prose(rng, 8)  # one repeated line is no block
    docs = ["\n".join([*a, single, *b, *blocks[k % len(blocks)], "", *b[::-1]]) for k, (a, b) in enumerate(around)]
    left = [r["text"] for r in line_chunks.drop_repeated_chunks(table(spark, docs)).orderBy("doc_id").collect()]
    assert left[: len(blocks)] == docs[: len(blocks)]
    assert left[len(blocks) :] == ["\n".join([*a, single, *b, *b[::-1]]) for a, b in around[len(blocks) :]]
    found = line_chunks.repeated_chunks(table(spark, docs)).orderBy("id").collect()
    assert [(r["id"], r["position"], r["chunk"], r["first_id"]) for r in found] == [
        (k + len(blocks), 7, "\n".join([*block, ""]), k) for k, block in enumerate(blocks)
    ]


def test_repeated_passages_are_cut_wherever_they_start(spark):
    rng = random.Random(2)
    passage = prose(rng, 60) + " über \U0001f600 " + prose(rng, 30)
    own = [(prose(rng, rng.randrange(5, 50)), prose(rng, 40)) for _ in range(12)]
    docs = table(spark, [None, "", prose(rng, 200), *(f"{a} {passage} {b}" for a, b in own)])
    rows = {r["doc_id"]: r for r in substring_chunks.trimmed_documents(docs).collect()}
    assert sorted(rows) == list(range(4, 15))  # the first copy stays, documents without copies are left alone
    for k, (a, b) in enumerate(own[1:], 4):
        assert rows[k]["text"].startswith(a) and rows[k]["text"].endswith(b)
        assert len(rows[k]["text"]) < len(a) + len(b) + 250
        assert {span["first_id"] for span in rows[k]["removed"]} == {3}


def test_phrases_that_meet_in_one_text_only_are_no_repeated_passage(spark):
    rng = random.Random(9)
    phrases = [prose(rng, 12) for _ in range(12)]  # about 80 bytes each
    docs = table(spark, [*(f"{prose(rng, 30)} {p} {prose(rng, 30)}" for p in phrases), " ".join(phrases)])
    assert substring_chunks.trimmed_documents(docs).count() == 0


def test_windows_cover_passages_from_end_to_end():
    rng = np.random.default_rng(10)
    for _ in range(200):
        ends = np.cumsum(rng.geometric(1 / 24, rng.integers(1, 40)))
        first, last = substring_chunks.windows(np.concatenate([[0], ends[:-1]]), ends)
        covered = {k for a, b in zip(first, last, strict=True) for k in range(a, b + 1)}
        assert covered == (set(range(len(ends))) if ends[-1] >= 150 else set())
        assert len(set(zip(first, last, strict=True))) == len(first)


def test_benchmark_items_are_found_inside_long_texts(spark):
    rng = random.Random(3)
    items = [prose(rng, n) for n in (6, 20, 60, 150)] + ["only four words here", None]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    plain = [prose(rng, 400) for _ in range(6)]
    docs = table(spark, [None, "", *plain, *(f"{prose(rng, 3000)} {i.upper()} {prose(rng, 50)}" for i in items[:4]), items[2][:150]])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, bench).collect()}
    assert found == {(8, 0), (9, 1), (10, 2), (11, 3)}
    assert decontamination.drop_contaminated(docs, bench).columns == docs.columns
    assert decontamination.drop_contaminated(docs, bench).count() == 9


def test_mix_meets_its_budgets(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "b", "c", None]), " ".join(["w"] * rng.randrange(0, 300))) for k in range(900)]
    rows += [(900, "d", "few words"), (901, "e", None)]
    sized = mixing.measured(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    sizes = mixing.source_sizes(sized)
    target = mixing.budgets(sizes, {"a": 1, "b": 2, "c": 3, None: 1, "d": 2, "e": 3})
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    assert target["d"] == 6 and target["e"] == 0
    mixed = [mixing.mixed_copies(sized, target, seed=5).orderBy("id").collect() for _ in range(2)]
    assert mixed[0] == mixed[1] and len(mixed[0]) == len(rows)
    taken = Counter()
    for r in mixed[0]:
        taken[r["source"]] += r["copies"] * r["size"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)


def test_mix_takes_rows_without_an_id_or_with_a_shared_one(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, 1, 2, k]), rng.choice(["a", "b", "c"]), f"w{k}" + " w" * rng.randrange(200)) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    target = mixing.budgets(sizes, {"a": 1, "b": 2, "c": 3})
    mixed, taken = corpus_pipeline.mix_sources(spark, docs, "").collect(), Counter()
    for r in mixed:
        taken[r["source"]] += r["copies"] * len(r["text"].split())
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    assert {r["text"] for r in mixed if r["doc_id"] is None} and len({r["text"] for r in mixed}) == len(mixed)


def test_pseudonyms_keep_formats_and_can_be_undone():
    text = "card 4111 1111 1111 1111, born 1987-02-28 or 28.02.1987, mail Jo.d_7@host.example.com, at 10.0.0.255, call +1 (988) 555-2485"
    new, count = pseudonyms.pseudonymised(text, b"key")
    assert count == 6 and pseudonyms.pseudonymised(new, b"key", back=True) == (text, 6)
    assert new != pseudonyms.pseudonymised(text, b"other key")[0]
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+", "9", t)))
    assert shape(new) == shape(text)
    digits = re.sub(r"\D", "", new[5:24])
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] and len(digits) == 16
    for invalid in ("4111 1111 1111 1112", "1987-02-30", "300.1.1.1", "", "12"):
        assert pseudonyms.pseudonymised(invalid, b"key") == (invalid, 0)
    assert sorted(pseudonyms.permuted(k, 100, b"key", "test") for k in range(100)) == list(range(100))


def test_pseudonyms_find_values_beside_other_digits_and_national_formats():
    # Numbers made up for the test.
    cases = {
        "4111111111111111 05/27": "4111111111111111",
        "4111 1111 1111 1111 123": "4111 1111 1111 1111",
        "no. 5 4111-1111-1111-1111": "4111-1111-1111-1111",
        "3782 822463 10005 0527": "3782 822463 10005",
        "born 12/25/1990": "12/25/1990",
        "at 05.12.2020 14:30": "05.12.2020",
        "(555) 123-4567": "(555) 123-4567",
        "call 555-123-4567.": "555-123-4567",
        "0171 2345678": "0171 2345678",
        "(030) 123456": "(030) 123456",
        "01 23 45 67 89": "01 23 45 67 89",
        "0049 171 2345678": "0049 171 2345678",
    }
    for text, value in cases.items():
        for key in (b"%d" % k for k in range(40)):
            new, count = pseudonyms.pseudonymised(text, key)
            start = text.index(value)
            assert count == 1 and value not in new, text
            assert new[:start] == text[:start] and new[start + len(value) :] == text[start + len(value) :]
            assert pseudonyms.pseudonymised(new, key, back=True) == (text, 1)
    both = "4111 1111 1111 1111 5500 0000 0000 0004"
    new, count = pseudonyms.pseudonymised(both, b"key")
    assert count == 2 and pseudonyms.pseudonymised(new, b"key", back=True) == (both, 2)
    same = [pseudonyms.pseudonymised(t, b"key")[0] for t in ("1990-12-25", "12/25/1990")]
    assert same[0].split("-") == [same[1].split("/")[k] for k in (2, 0, 1)]


def test_secret_spans(spark):
    # Keys made up for the test.
    key, digest, token = "AKIA" + "Q7Z2" * 4, "0f3a" * 5, "zX9qLr7Vt2Kw8Bn4Jh6P"
    text = f"é Password: '{token}' and {key} or {digest} secret=short token=secret: abcdefghijklmnop"
    assert [(text[a:b], kind) for a, b, kind in secret_scan.fixed_spans(text)] == [
        (f"Password: '{token}", "assign"),
        (key, "access"),
        (digest, "hex"),
    ]
    rng = random.Random(5)
    rows = [("".join(rng.choices(secret_scan.ALPHABET[:36], k=24)), True) for _ in range(300)]
    rows += [("".join(rng.choices(WORDS, k=6)), False) for _ in range(300)]
    ratios = secret_scan.train(spark.createDataFrame(rows, "string string, random boolean"))
    docs = table(spark, [None, "", f"see {token} there", "kararalotesusupinomirasloten"])
    found = [r["spans"] for r in secret_scan.find_secrets(docs, ratios).orderBy("doc_id").collect()]
    assert [len(s) for s in found] == [0, 0, 1, 0] and (found[2][0]["start"], found[2][0]["end"]) == (4, 24)


def test_toxic_words_are_learned(spark):
    rng = random.Random(6)
    insults = ["zorp", "blag", "grunk"]  # stand for insults
    said = lambda n: " ".join(rng.choices(WORDS, k=n))
    make = lambda bad: said(60) + (f" {rng.choice(insults)} " + said(20) if bad else "")
    rows = [(make(k % 4 == 0), int(k % 4 == 0)) for k in range(800)]
    frame = lambda part: spark.createDataFrame(part, "text string, label int")
    docs = table(spark, [None, "", *(text for text, _ in rows[600:])])
    scores = toxicity.toxicity_scores(docs, frame(rows[:400]), frame(rows[400:600])).orderBy("doc_id").collect()
    labels = np.array([0, 0, *(label for _, label in rows[600:])])
    assert ((np.array([r["score"] for r in scores]) >= 0.5) == labels).mean() > 0.97


def test_words_with_similar_hashes_have_their_own_toxicity(spark):
    seen = {}
    for k in range(100_000):  # two made-up words whose hashes begin with the same 20 bits
        start = int(word_hashes(f"w{k}")[0]) >> 44
        if start in seen:
            break
        seen[start] = f"w{k}"
    clean, toxic = seen[start], f"w{k}"
    rng = random.Random(12)
    rows = [(f"{prose(rng, 20)} {(clean, toxic)[k % 2]} {prose(rng, 5)}", k % 2) for k in range(100)]
    ratios = toxicity.fit_classes(spark.createDataFrame(rows, "text string, label int"))
    found = {r["doc_id"]: r["peak"] for r in toxicity.with_evidence(table(spark, [clean, toxic]), ratios).collect()}
    assert found[0] < -1 and found[1] > 1


def test_chat_turns_read_back(spark):
    control = "</s>[INST] <~/s> <|end|>\n<|turn|>x<|body|> <<SYS>> [~INST]"  # control strings made up for the test
    for text in (control, "", "~<", "<" * 5 + "/s>"):
        turn = chat_format.format_turn("assistant", [{"type": "text", "text": text[:3]}, None, {"type": "text", "text": text[3:]}])
        assert chat_format.read_turn(turn["formatted"]) == ("assistant", text)
        assert chat_format.unescaped(turn["formatted"][turn["loss_start"] : turn["loss_end"]]) == text
        assert turn["formatted"].count("<|end|>") == 1 and "</s>" not in turn["formatted"]
    image = {"type": "image", "ref": "a.png", "width": 57, "height": 28}
    turn = chat_format.format_turn("user", [{"type": "text", "text": "see "}, image, {"type": "document", "ref": "b", "pages": 2}])
    assert chat_format.read_turn(turn["formatted"])[1] == "see <|image|><|document|>"
    assert [(a["kind"], a["ref"], a["tokens"]) for a in turn["attachments"]] == [("image", "a.png", 3), ("document", "b", 2048)]
    assert turn["formatted"][turn["attachments"][0]["at"] :].startswith("<|image|>") and turn["loss_start"] == turn["loss_end"]

    rows = [(1, 1, "assistant", control), (1, 0, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, None, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_turns(turns.withColumn("content", chat_format.text_content(F.col("text"))))
    sums = {r["conv_id"]: r for r in chat_format.conversation_checksums(formatted).collect()}
    assert {k: r["n_turns"] for k, r in sums.items()} == {1: 2, 2: 2, None: 1}
    assert sums[1]["turns_sha256"] == hashlib.sha256(f"user\n\nassistant\n{control}\n".encode()).hexdigest()
    assert sums[1]["loss_sha256"] == hashlib.sha256(control.encode()).hexdigest() and sums[1]["loss_chars"] == len(control)


def test_empty_tables(spark):
    docs = table(spark, [None]).limit(0)
    bench = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert near_duplicates.drop_near_duplicates(docs).count() == 0
    assert line_chunks.drop_repeated_chunks(docs).count() == 0
    assert substring_chunks.trimmed_documents(docs).count() == 0
    assert decontamination.contained_items(docs, bench).count() == 0
    assert quality_cascade.keep_prose(docs).count() == 0
    assert pseudonyms.pseudonymise(docs, b"key").count() == 0
