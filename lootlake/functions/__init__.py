"""Column expressions: typing raw text, cleaning strings, parsing list literals."""

from lootlake.functions.parse import (
    day_of,
    plain_decimal,
    prefix_before,
    wall_clock_time,
    whole_number,
)
from lootlake.functions.text import (
    MISSING,
    conform_columns,
    event_key,
    fill_then_trim,
    parse_id_list,
    parse_list_lossy,
    parse_quoted_list,
    recode_prefix,
    source_key,
    strip_outer_quotes,
)

__all__ = [
    "MISSING",
    "conform_columns",
    "day_of",
    "event_key",
    "fill_then_trim",
    "parse_id_list",
    "parse_list_lossy",
    "parse_quoted_list",
    "plain_decimal",
    "prefix_before",
    "recode_prefix",
    "source_key",
    "strip_outer_quotes",
    "wall_clock_time",
    "whole_number",
]
