"""Column expressions: casts, contents repair and parsing, text normalisation."""

from concierge.functions.casts import (
    export_date_of,
    null_marker_to_null,
    to_int,
    to_timestamp,
)
from concierge.functions.contents import (
    avg_spending_per_visitor,
    contents_problem,
    parse_items,
    parse_items_lenient,
    repair_json_text,
    stay_period,
    with_parsed_items,
)
from concierge.functions.text import collapse_whitespace, name_match_key, normalised_name

__all__ = [
    "avg_spending_per_visitor", "collapse_whitespace", "contents_problem", "export_date_of",
    "name_match_key", "normalised_name", "null_marker_to_null", "parse_items", "parse_items_lenient",
    "repair_json_text", "stay_period", "to_int", "to_timestamp", "with_parsed_items",
]
