"""Text cleaning and key building for feed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.functions.parse import _col

MISSING = "N/A"

# A list item quoted with single or double quotes, allowing backslash escapes
# inside; used to read Python-style list literals such as ['a', "b's"].
QUOTED_ITEM = r"""'[^'\\]*(?:\\.[^'\\]*)*'|"[^"\\]*(?:\\.[^"\\]*)*\""""
# Characters the lossy list parser deletes before splitting at commas.
LOSSY_LIST_CHARS = r"""[\[\]'" ]"""


def strip_outer_quotes(text: Column | str) -> Column:
    """Remove one double quote at the very start and one at the very end, then trim spaces.

    Each quote is removed independently, so `"Win` gives `Win`, `""Win""`
    gives `"Win"`, and a quote behind a leading space survives.
    """
    t = _col(text)
    return F.trim(F.regexp_replace(F.regexp_replace(t, r'^"', ""), r'"\z', ""))


def fill_then_trim(text: Column | str, missing: str = MISSING) -> Column:
    """NULL becomes `missing`; then spaces are trimmed, so blank text gives ''."""
    return F.trim(F.coalesce(_col(text), F.lit(missing)))


def source_key(id_col: Column | str, source: Column | str) -> Column:
    """`<id>-<source>`: ids are only unique within one source.  A NULL id gives the source."""
    return F.concat_ws("-", _col(id_col), _col(source))


def event_key(actor: Column | str, item: Column | str, source: Column | str) -> Column:
    """`<actor>_<item>-<source>`, e.g. `7_10_1-steam`; a NULL actor gives `<item>-<source>`."""
    return F.concat_ws("-", F.concat_ws("_", _col(actor), _col(item)), _col(source))


def recode_prefix(text: Column | str, prefix: str, default: str = MISSING) -> Column:
    """Keep values starting with `prefix` (case-sensitive); anything else becomes `default`."""
    t = _col(text)
    return F.when(t.startswith(prefix), t).otherwise(F.lit(default))


def parse_quoted_list(text: Column | str, missing: str = MISSING) -> Column:
    """Items of a list literal such as `['Blue Sky', "Bob's Shop", None]`.

    Quoted items are kept in order with their text intact (commas, spaces and
    apostrophes included) and duplicates kept; bare items such as `None` are
    not items.  `[]` gives an empty array and a NULL list gives `[missing]`.
    """
    t = _col(text)
    items = F.regexp_extract_all(t, F.lit(QUOTED_ITEM), 0)
    unquoted = F.transform(items, lambda x: x.substr(F.lit(2), F.length(x) - 2))
    return F.when(t.isNull(), F.array(F.lit(missing))).otherwise(unquoted)


def parse_list_lossy(text: Column | str, missing: str = MISSING) -> Column:
    """Lossy list parsing: delete brackets, quotes and spaces, then split at commas.

    Empty pieces are dropped; `['Acme, Inc.']` gives `Acme` and `Inc.`.
    """
    t = _col(text)
    pieces = F.split(F.regexp_replace(t, LOSSY_LIST_CHARS, ""), ",")
    kept = F.filter(pieces, lambda x: x != F.lit(""))
    return F.when(t.isNull(), F.array(F.lit(missing))).otherwise(kept)


def parse_id_list(text: Column | str) -> Column:
    """Whole-number items of a list literal such as `[10, x, 30]` (gives [10, 30]).

    Items are trimmed; malformed and empty items are dropped; order and
    duplicates are kept; a NULL list stays NULL.
    """
    from lootlake.functions.parse import whole_number

    t = _col(text)
    inner = F.regexp_replace(F.regexp_replace(t, r"^\s*\[", ""), r"\]\s*\z", "")
    ids = F.transform(F.split(inner, ","), lambda x: whole_number(x))
    return F.when(t.isNotNull(), F.filter(ids, lambda x: x.isNotNull()))


def conform_columns(df: DataFrame, required: list[str], optional: list[str], feed: str) -> DataFrame:
    """Add absent optional columns as NULL text; fail naming an absent required column."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"feed {feed} lacks required column(s): {', '.join(missing)}")
    absent = {c: F.lit(None).cast("string") for c in optional if c not in present}
    return df.withColumns(absent) if absent else df
