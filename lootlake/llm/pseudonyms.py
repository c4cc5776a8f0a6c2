"""Format-preserving pseudonyms for personal numbers, dates and addresses.

A value is replaced by another one of its format: a card number by one that
passes the same checksum, a date by a date.  The replacement is a permutation
under a secret key (a Feistel network over the values that the format allows),
so equal values get equal pseudonyms in every document, different ones never
meet, and who holds the key can go back.

Digits right beside a card number can make another reading of it valid.  Where a
pseudonym would be read differently there, the next one is taken, so that the
way back stays open.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 10

#: Digits of a card number, commonest first.
CARD_LENGTHS = (16, 15, 14, 13, 17, 18, 19)

#: First and last day that a date may be mapped to.
DAYS = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()

_LETTERS, _CAPITALS, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
_ALPHABET = {c: letters for letters in (_LETTERS, _CAPITALS, _DIGITS) for c in letters}


def permuted(value: int, size: int, key: bytes, kind: str, back: bool = False) -> int:
    """The number in range(size) that `value` is mapped to, or with `back` the one that is mapped to it.

    The network works on two digits to the base of the size's root.  Where it leaves the range,
    it is applied again; that ends, as it ends at `value` at the latest.
    """
    base = isqrt(size - 1) + 1 if size > 1 else 1
    while True:
        left, right = divmod(value, base)
        for n in range(ROUNDS):
            n = ROUNDS - 1 - n if back else n
            fixed = left if back else right
            told = f"{kind} {size} {n} {fixed}".encode()
            mask = int.from_bytes(blake2b(told, key=key, digest_size=32).digest()) % base
            left, right = ((right - mask) % base, left) if back else (right, (left + mask) % base)
        value = left * base + right
        if value < size:
            return value


def permuted_text(text: str, key: bytes, kind: str, back: bool = False) -> str:
    """`text` with its ASCII letters and digits permuted together, each within its kind."""
    value, size = 0, 1
    for c in text:
        if letters := _ALPHABET.get(c):
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    value, out = permuted(value, size, key, kind, back), []
    for c in reversed(text):
        if letters := _ALPHABET.get(c):
            value, place = divmod(value, len(letters))
            c = letters[place]
        out.append(c)
    return "".join(reversed(out))


def luhn_digit(digits: str) -> str:
    """The check digit that payment card numbers end with."""
    doubled = [int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits))]
    return str(-sum(d - 9 * (d > 9) for d in doubled) % 10)


def card_spans(run: str) -> list[tuple[int, int]]:
    """Where card numbers stand in a row of digit groups, which may hold other numbers before and after them.

    A card number is the whole row, a single group, or groups of three digits or more of which the
    first starts as those of payment networks do.  Of numbers that overlap, the one whose length is commoner counts.
    """
    groups = [m.span() for m in re.finditer(r"\d+", run)]
    found: dict[int, list[tuple[int, int]]] = {}
    for i, (start, _) in enumerate(groups):
        digits = ""
        for k, (a, b) in enumerate(groups[i:], i):
            digits += run[a:b]
            whole = i == 0 and k == len(groups) - 1
            if len(digits) > CARD_LENGTHS[-1]:
                break
            inside = i == k or run[start] in "23456" and all(y - x >= 3 for x, y in groups[i : k + 1])
            if len(digits) in CARD_LENGTHS and (whole or inside) and luhn_digit(digits[:-1]) == digits[-1]:
                found.setdefault(len(digits), []).append((start, b))
    spans: list[tuple[int, int]] = []
    for length in CARD_LENGTHS:
        for start, end in found.get(length, []):
            if all(end <= a or b <= start for a, b in spans):
                spans.append((start, end))
    return sorted(spans)


def _cards(found: re.Match, key: bytes, back: bool) -> tuple[str, int]:
    """The first digit, which names the network, and the separators stay."""
    run = found[0]
    spans = card_spans(run)
    for start, end in reversed(spans) if back else spans:
        while True:
            body = run[start] + permuted_text(run[start + 1 : end - 1], key, "card", back)
            run = run[:start] + body + luhn_digit(re.sub(r"\D", "", body)) + run[end:]
            if card_spans(run) == spans:
                break
    return run, len(spans)


def _phone(found: re.Match, key: bytes, back: bool) -> str | None:
    """The country code or the first digits of a national number, and the separators stay."""
    kind = next(k for k in ("country", "trunk", "abroad", "area") if found[k] is not None)
    if kind != "country" and _beside_card(found):
        return None
    return found[kind] + permuted_text(found[0][len(found[kind]) :], key, "phone", back)


def _beside_card(found: re.Match) -> bool:
    """Whether the match shares digits with a card number."""
    first = max(0, found.start() - 24)
    for run in CARD_RUN.finditer(found.string, first, found.end() + 24):
        if any(run.start() + a < found.end() and found.start() < run.start() + b for a, b in card_spans(run[0])):
            return True
    return False


def _address(found: re.Match, key: bytes, back: bool) -> str | None:
    parts = [int(p) for p in found[0].split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permuted(int.from_bytes(bytes(parts)), 2**32, key, "ip", back).to_bytes(4)))


def _date(found: re.Match, key: bytes, back: bool) -> str | None:
    """Years from 1900 to 2099; the order of the parts and the separators stay.

    Where the year is last, the day is first, or the month if only that gives a date.  Days after
    the 12th are mapped to such days and others to others, so a pseudonym is read in the same order.
    """
    by = found["s"] or found["s2"]
    for order in ["%Y{0}%m{0}%d"] if found["y"] else ["%d{0}%m{0}%Y", "%m{0}%d{0}%Y"]:
        parts = dict(zip(order[1::5], found[0].split(by), strict=True))
        try:
            old = date(int(parts["Y"]), int(parts["m"]), int(parts["d"]))
        except ValueError:
            continue
        new = old
        while DAYS[0] <= old.toordinal() <= DAYS[1]:
            new = date.fromordinal(DAYS[0] + permuted(new.toordinal() - DAYS[0], DAYS[1] - DAYS[0] + 1, key, "date", back))
            if (new.day > 12) == (old.day > 12):
                return new.strftime(order.format(by))
    return None


def _mail(found: re.Match, key: bytes, back: bool) -> str | None:
    """The domain stays."""
    return permuted_text(found["name"], key, "mail", back) + found["domain"]


#: Neighbouring groups of digits that can hold a card number.
CARD_RUN = re.compile(r"(?<![\w.+-])\d(?:[ -]?\d){12,}(?![\w-])", re.A)

#: Phone numbers with a country code, then national ones: with a leading zero, and of three, three and four digits.
PHONE = re.compile(
    r"(?P<country>\+\d{1,3}[ .-]?)\(?\d(?:[ ().-]{0,2}\d){6,13}(?!\d)"
    r"|(?<![\w.,+-])(?!\d\d([-/.])\d\d\2\d{4}(?!\d))(?P<trunk>\(?0[1-9])(?:[ ()./-]{0,3}\d){7,10}(?![\w-])"
    r"|(?<![\w.,+-])(?P<abroad>00[1-9]\d?)(?:[ ()./-]{0,3}\d){7,11}(?![\w-])"
    r"|(?<![\w.,+-])(?P<area>(?:1[ .-])?(?:\([2-9](?=\d\d\))|[2-9](?=\d\d[ .-])))\d\d(?:\) ?|[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    re.A,
)

#: What is replaced: the sign without which a text can't hold one, a pattern, and a function that checks and maps a match.
KINDS: dict[str, tuple[str, re.Pattern, Callable[[re.Match, bytes, bool], str | tuple[str, int] | None]]] = {
    "mail": ("@", re.compile(r"(?P<name>[A-Za-z0-9._%+-]{1,64})(?P<domain>@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)", re.A), _mail),
    "ip": (".", re.compile(r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", re.A), _address),
    "date": (
        "",
        re.compile(
            r"(?<!\d)(?:(?P<y>\d{4})(?P<s>[-/.])(?P<m>\d\d)(?P=s)(?P<d>\d\d)|(?P<d2>\d\d)(?P<s2>[-/.])(?P<m2>\d\d)(?P=s2)(?P<y2>\d{4}))(?!\d)",
            re.A,
        ),
        _date,
    ),
    "card": ("", CARD_RUN, _cards),
    "phone": ("", PHONE, _phone),
}


def pseudonymised(text: str, key: bytes, back: bool = False) -> tuple[str, int]:
    """The text with each valid value replaced, and how many there were.  Invalid ones stay."""
    count = 0
    for sign, pattern, replaced in reversed(KINDS.values()) if back else KINDS.values():

        def new(found: re.Match) -> str:
            nonlocal count
            value = replaced(found, key, back)
            value, n = value if isinstance(value, tuple) else (value, value is not None)
            count += n
            return found[0] if value is None else value

        if sign in text:
            text = pattern.sub(new, text)
    return text, count


def pseudonymise(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text, n_replaced) for each row of `docs`; a row without text stays without, with 0 replaced."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                done = [(None, 0) if t is None else pseudonymised(t, key) for t in part.column(1).to_pylist()]
                texts, counts = pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), texts, counts], [id_col, text_col, "n_replaced"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, docs[text_col].cast("string")).mapInArrow(rows, f"`{id_col}` {id_type}, `{text_col}` string, n_replaced bigint")
