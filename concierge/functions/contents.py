"""Repair and parse the JSON item list held in an order's `contents` cell.

All of it is built-in Spark expressions, so parsing stays inside whole-stage
code generation; no Python runs per row.

Parsing is strict: the text must be exactly one JSON value. An object is one
item; an array whose elements are all objects is its items; anything else
(blank, invalid, trailing text, a scalar, an array holding a non-object) gives
no item.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from concierge.functions.casts import null_marker_to_null
from concierge.functions.text import UNICODE_WHITESPACE_RUN
from concierge.schemas import ITEM_SCHEMA, ITEMS_SCHEMA

# Standard JSON only: no single quotes, no NaN or Infinity, no leading zeros.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
}

# Wrapper used to tell "one complete JSON value" from "a value and then more".
_WRAP_OPEN = '{"value":'
_WRAP_CLOSE = ',"__complete__":true}'


def repair_json_text(c: Column) -> Column:
    """Undo the export's quoting damage, in order: strip every leading and
    trailing '"', turn each '""' into '"', collapse each run of Unicode white
    space (inside values too) to one space, and trim."""
    s = F.btrim(c, F.lit('"'))
    s = F.replace(s, F.lit('""'), F.lit('"'))
    s = F.regexp_replace(s, UNICODE_WHITESPACE_RUN, " ")
    return F.trim(s)


def is_one_json_value(text: Column) -> Column:
    """True when the text is exactly one JSON value, with nothing after it.

    Members after an object would fit into the wrapper; as an array, they make
    a second element or invalid JSON."""
    wrapped = F.concat(F.lit(_WRAP_OPEN), text, F.lit(_WRAP_CLOSE))
    parsed = F.from_json(wrapped, "`__complete__` boolean", STRICT_JSON)
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(parsed["__complete__"] & alone, F.lit(False))


def first_char(text: Column) -> Column:
    """The first character after JSON white space."""
    return F.substring(F.ltrim(text, F.lit(" \t\r\n")), 1, 1)


def _items_of_valid(text: Column) -> Column:
    """Items of a text already known to be one JSON value (null when it is
    not an object or an all-object array).

    As an item array, an array holding a scalar, string or nested array
    parses to null (or, with partial results, holds a null element), and so
    does a null element itself: only all-object arrays have no null."""
    first = first_char(text)
    as_items = F.from_json(text, ITEMS_SCHEMA, STRICT_JSON)
    all_objects = F.coalesce(F.forall(as_items, lambda e: e.isNotNull()), F.lit(False))
    return (
        F.when(first == "{", F.array(F.from_json(text, ITEM_SCHEMA, STRICT_JSON)))
        .when((first == "[") & all_objects, as_items)
    )


def parse_items(contents: Column) -> Column:
    """array<item> of the repaired cell as one column expression; empty when
    nothing parses. JSON keys are case-sensitive; missing keys and wrongly
    typed values are null. Prefer ``with_parsed_items`` on DataFrames: it
    repairs each cell once."""
    text = repair_json_text(null_marker_to_null(contents))
    items = F.when(is_one_json_value(text), _items_of_valid(text))
    return F.coalesce(items, F.array().cast(ITEMS_SCHEMA))


_TMP = ("_contents_raw", "_contents_raw_ok", "_contents_text", "_contents_ok")


def with_parsed_items(df: DataFrame, contents: str = "contents", out: str = "items", lenient: bool = False,
                      problem: str | None = None) -> DataFrame:
    """Adds ``out``, the item array of the ``contents`` cell (empty when
    nothing parses), and optionally ``problem``, why it yields no item.

    Each step is its own projection, so every cell is repaired once and each
    JSON parse runs once per row; Catalyst does not merge projections that
    would repeat such expensive expressions.

    ``lenient`` parses the raw cell first and repairs it only when that
    fails, keeping valid JSON the repair would break."""
    raw_c, raw_ok, text_c, ok_c = _TMP
    d = df.withColumn(raw_c, null_marker_to_null(F.col(contents)))
    if lenient:
        d = d.withColumn(raw_ok, is_one_json_value(F.col(raw_c)))
        d = d.withColumn(text_c, F.when(F.col(raw_ok), F.col(raw_c)).otherwise(repair_json_text(F.col(raw_c))))
        d = d.withColumn(ok_c, F.col(raw_ok) | is_one_json_value(F.col(text_c)))
    else:
        d = d.withColumn(text_c, repair_json_text(F.col(raw_c)))
        d = d.withColumn(ok_c, is_one_json_value(F.col(text_c)))
    items = F.when(F.col(ok_c), _items_of_valid(F.col(text_c)))
    d = d.withColumn(out, F.coalesce(items, F.array().cast(ITEMS_SCHEMA)))
    if problem:
        # Only rows without items reach the blank test (CASE evaluates lazily).
        blank = F.col(raw_c).isNull() | F.col(raw_c).rlike(r"^(?U)\s*$")
        d = d.withColumn(
            problem,
            F.when(F.size(out) > 0, F.lit(None).cast("string"))
            .when(blank, F.lit("missing"))
            .when(~F.col(ok_c), F.lit("invalid"))
            .otherwise(F.lit("not_items")),
        )
    return d.drop(*[c for c in _TMP if c != contents])


def parse_items_lenient(contents: Column) -> Column:
    """Column form of the lenient parse (see ``with_parsed_items``)."""
    raw = null_marker_to_null(contents)
    repaired = repair_json_text(raw)
    items = (
        F.when(is_one_json_value(raw), _items_of_valid(raw))
        .when(is_one_json_value(repaired), _items_of_valid(repaired))
    )
    return F.coalesce(items, F.array().cast(ITEMS_SCHEMA))


def contents_problem(contents: Column) -> Column:
    """Column form of the reason a cell yields no item: 'missing' (null, the
    NULL marker, or blank), 'invalid' (the repaired text is not one complete
    JSON value) or 'not_items' (valid JSON, but a scalar, an empty array or
    an array holding a non-object). Null when the cell yields items."""
    raw = null_marker_to_null(contents)
    text = repair_json_text(raw)
    items = _items_of_valid(text)
    blank = raw.isNull() | raw.rlike(r"^(?U)\s*$")
    return (
        F.when(blank, F.lit("missing"))
        .when(~is_one_json_value(text), F.lit("invalid"))
        .when(items.isNull() | (F.size(items) == 0), F.lit("not_items"))
    )


def stay_period(check_out: Column, check_in: Column) -> Column:
    """Calendar days from check-in to check-out; may be negative or null."""
    return F.datediff(check_out, check_in)


def avg_spending_per_visitor(price: Column, visitors: Column) -> Column:
    """Order price per visitor as a 32-bit float; null for zero or null visitors."""
    return F.try_divide(price, F.when(visitors != 0, visitors)).cast("float")
