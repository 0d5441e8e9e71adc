"""Column-level building blocks: code maps and scalar rules."""

from cohortsync.functions.codes import CODE_MAPS
from cohortsync.functions.scalar import (
    SENTINEL_TEXT,
    any_distinct,
    audit_stamp,
    blank_to_null,
    date_from_parts,
    decode_codes,
    decode_by_selector,
    decode_or_text,
    first_token,
    in_codes,
    integer_text,
    is_sentinel,
    level,
    map_literal,
    parse_date,
    pick_by_selector,
    prefer_new,
    sentinel_null,
    singleton_array,
    text_to_int,
    tristate_label,
    truncate_code,
    value_text,
    visit_ordinal,
    weighted_score,
)

__all__ = [
    "CODE_MAPS",
    "SENTINEL_TEXT",
    "any_distinct",
    "audit_stamp",
    "blank_to_null",
    "date_from_parts",
    "decode_codes",
    "decode_by_selector",
    "decode_or_text",
    "first_token",
    "in_codes",
    "integer_text",
    "is_sentinel",
    "level",
    "map_literal",
    "parse_date",
    "pick_by_selector",
    "prefer_new",
    "sentinel_null",
    "singleton_array",
    "text_to_int",
    "tristate_label",
    "truncate_code",
    "value_text",
    "visit_ordinal",
    "weighted_score",
]
