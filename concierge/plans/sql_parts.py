"""Shared pieces of the DuckDB reference SQL that tests run against the same
tables (registered as views under their table names). They restate the
rules independently of the Spark code: casts, export file dates, the
contents repair and strict parse, and the latest-record choice."""

from __future__ import annotations

from concierge.schemas import INTEGER_COLUMNS, ITEM_FIELDS, ORDER_COLUMNS, TIMESTAMP_COLUMNS

# Unicode white space (the White_Space property) as an RE2 class.
UNICODE_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def int_sql(c: str) -> str:
    return f"TRY_CAST(trunc(TRY_CAST(NULLIF({c}, '\\N') AS DOUBLE)) AS INTEGER)"


def ts_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN TRY_CAST({c} AS TIMESTAMP) END")


def file_date_sql(c: str = "source_file") -> str:
    return (f"TRY_STRPTIME(regexp_extract(regexp_extract({c}, '([^/]*)$', 1), '_(\\d{{8}})[^_]*$', 1), "
            f"'%Y%m%d')::DATE")


def typed_columns_sql(text_nulls: bool = True) -> str:
    """Every order column cast as the Spark jobs cast it."""
    out = []
    for c in ORDER_COLUMNS:
        if c in INTEGER_COLUMNS:
            out.append(f"{int_sql(c)} AS {c}")
        elif c in TIMESTAMP_COLUMNS:
            out.append(f"{ts_sql(c)} AS {c}")
        elif text_nulls:
            out.append(f"NULLIF({c}, '\\N') AS {c}")
        else:
            out.append(c)
    return ", ".join(out)


def repaired_sql(c: str = "contents") -> str:
    """Strip outer quotes, undouble quotes, collapse Unicode white space, trim."""
    s = f"trim(NULLIF({c}, '\\N'), '\"')"
    s = f"replace({s}, '\"\"', '\"')"
    s = f"regexp_replace({s}, '{UNICODE_WS}', ' ', 'g')"
    return f"trim({s}, ' ')"


def _field(obj: str, key: str, typ) -> str:
    path = f"'$.\"{key}\"'"
    if typ.simpleString() == "string":
        return (f"CASE WHEN json_type({obj}, {path}) IN ('VARCHAR') THEN json_extract_string({obj}, {path}) "
                f"WHEN json_type({obj}, {path}) NOT IN ('NULL') THEN json_extract({obj}, {path})::VARCHAR END")
    return (f"CASE WHEN json_type({obj}, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract({obj}, {path})::VARCHAR AS INTEGER) END")


def item_fields_sql(obj: str = "item") -> str:
    return ", ".join(f"{_field(obj, k, t)} AS {k}" for k, t, _ in ITEM_FIELDS)


def items_cte(source: str, keep: str) -> str:
    """CTEs turning ``source`` (with a ``contents`` column) into one row per
    item (``item`` JSON, ``line_no`` 1-based) of each record whose repaired
    contents is an object or an all-object array; ``keep`` lists carried
    columns. Defines ``repaired``, ``valid`` and ``item_rows``."""
    return f"""
repaired AS (
  SELECT {keep}, {repaired_sql()} AS t FROM {source}
),
valid AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS jt FROM repaired
),
arrays AS (
  SELECT * FROM valid
  WHERE jt = 'ARRAY' AND json_array_length(t) > 0
    AND NOT list_bool_or(list_transform(json_extract(t, '$[*]'), lambda x: json_type(x) <> 'OBJECT'))
),
item_rows AS (
  SELECT {keep}, t AS item, 1 AS line_no FROM valid WHERE jt = 'OBJECT'
  UNION ALL
  SELECT {keep}, u.item, u.line_no FROM arrays,
    LATERAL (SELECT unnest(json_extract(t, '$[*]')) AS item, generate_subscripts(json_extract(t, '$[*]'), 1) AS line_no) u
)"""


# Columns compared after the choice keys, in the Spark job's order.
_REST = [c for c in ORDER_COLUMNS if c not in ("order_seq", "contents", "status")] + ["source_file"]


def latest_state_cte() -> str:
    """CTE ``latest``: each order's chosen record with latest_file and
    record_count, from '.csv' files."""
    order_by = ", ".join(
        ["file_date DESC NULLS LAST", "greatest(complete_date, refuse_date, check_date) DESC NULLS LAST",
         "contents DESC NULLS LAST", "status DESC NULLS LAST"]
        + [f"{c} DESC NULLS LAST" for c in _REST]
    )
    cols = ", ".join(ORDER_COLUMNS)
    return f"""
typed AS (
  SELECT {typed_columns_sql()}, source_file, {file_date_sql()} AS file_date
  FROM hotel_order WHERE source_file LIKE '%.csv'
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY order_seq) AS record_count,
         row_number() OVER (PARTITION BY order_seq ORDER BY {order_by}) AS rn
  FROM typed WHERE order_seq IS NOT NULL
),
latest AS (
  SELECT {cols}, source_file AS latest_file, record_count FROM ranked WHERE rn = 1
)"""


def order_lines_cte() -> str:
    """CTEs ``latest`` and ``lines`` (order_lines)."""
    keep = ("order_seq, hotel_seq, room_seq, customer_seq, order_price, reg_date, check_date, complete_date, "
            "check_in, check_out, visitor_cnt, visit_adult_cnt, visit_child_cnt, visit_baby_cnt, "
            "room_building_seq, room_floor_seq")
    return f"""{latest_state_cte()},
done AS (SELECT * FROM latest WHERE status = 'COMPLETE'),
{items_cte("done", keep)},
lines AS (
  SELECT order_seq, line_no::INTEGER AS line_no, hotel_seq, room_seq, customer_seq, order_price, reg_date,
         check_date, complete_date, check_in, check_out, visitor_cnt, visit_adult_cnt, visit_child_cnt,
         visit_baby_cnt, room_building_seq, room_floor_seq,
         {", ".join(f"{_field('item', k, t)} AS {c}" for k, t, c in ITEM_FIELDS)}
  FROM item_rows
)"""


def features_items_cte(lenient: bool = False) -> str:
    """CTE ``features_items``: item rows of completed '.csv' records with the
    weekly job's casts and free_count fill, before the median (``lenient``
    parses the raw cell first)."""
    raw = "NULLIF(contents, '\\N')"
    text = (f"CASE WHEN {raw} IS NOT NULL AND json_valid({raw}) THEN {raw} ELSE {repaired_sql()} END"
            if lenient else repaired_sql())
    item_cols = ", ".join(
        f"coalesce({_field('item', k, t)}, 0) AS {c}" if c == "free_count" else f"{_field('item', k, t)} AS {c}"
        for k, t, c in ITEM_FIELDS if k != "orderType"
    )
    keep = ", ".join(c for c in ORDER_COLUMNS if c not in ("contents", "room_name", "customer_name", "refuse_date"))
    typed = ", ".join(
        f"{int_sql(c)} AS {c}" if c in INTEGER_COLUMNS else f"{ts_sql(c)} AS {c}" if c in TIMESTAMP_COLUMNS else c
        for c in ORDER_COLUMNS if c not in ("room_name", "customer_name", "refuse_date")
    )
    return f"""
src AS (
  SELECT {typed}, {text} AS t FROM hotel_order WHERE source_file LIKE '%.csv' AND status = 'COMPLETE'
),
valid AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS jt FROM src
),
arrays AS (
  SELECT * FROM valid
  WHERE jt = 'ARRAY' AND json_array_length(t) > 0
    AND NOT list_bool_or(list_transform(json_extract(t, '$[*]'), lambda x: json_type(x) <> 'OBJECT'))
),
item_rows AS (
  SELECT {keep}, t AS item FROM valid WHERE jt = 'OBJECT'
  UNION ALL
  SELECT {keep}, unnest(json_extract(t, '$[*]')) AS item FROM arrays
),
features_items AS (
  SELECT {keep}, {item_cols} FROM item_rows
)"""
