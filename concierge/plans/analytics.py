"""Analytics jobs over current orders and their item lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.operators import analytics as A, hotels as H, quality as Q, segments, sketches as S
from concierge.operators.recommend import recommend_items
from concierge.plans import sql_parts
from concierge.schemas import INTEGER_COLUMNS, TIMESTAMP_COLUMNS
from concierge.plans.orders import export_records, order_latest_state, order_lines
from concierge.sources.tables import read_table
from concierge.workspace import run_dir


def item_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of each menu item and its canonical name."""
    return A.item_name_variants(order_lines(spark, tables_dir))


def item_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price validity periods per menu item."""
    return A.item_price_history(order_lines(spark, tables_dir))


def hotel_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue, orders and items per hotel."""
    return A.hotel_weekly_revenue(order_lines(spark, tables_dir))


def item_sales_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales of each menu item per hotel."""
    return A.item_sales_by_hotel(order_lines(spark, tables_dir))


def top_items_per_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling items of each hotel by quantity."""
    return A.top_items_per_hotel(A.item_sales_by_hotel(order_lines(spark, tables_dir)), 10)


def department_service_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting, delay and completion times per department."""
    return A.department_service_times(order_lines(spark, tables_dir))


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How current orders end, per hotel."""
    return A.order_status_funnel(order_latest_state(spark, tables_dir))


def completion_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement-to-delivery minutes per hotel."""
    return A.completion_latency_percentiles(order_latest_state(spark, tables_dir))


def coupon_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use of each coupon and the amount discounted."""
    return A.coupon_usage(order_lines(spark, tables_dir))


def stay_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay lengths in nights per hotel."""
    return A.stay_length_distribution(order_latest_state(spark, tables_dir))


def spend_per_visitor_by_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per visitor by party make-up."""
    return A.spend_per_visitor_by_party(order_latest_state(spark, tables_dir))


def hourly_order_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders by hotel, weekday and hour."""
    return A.hourly_order_profile(order_latest_state(spark, tables_dir))


def room_floor_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand by hotel building and floor."""
    return A.room_floor_demand(order_lines(spark, tables_dir))


def customer_order_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-guest order summary with favourite item."""
    return A.customer_order_summary(order_lines(spark, tables_dir))


def guest_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five segments of guests by recency, frequency and spend."""
    return segments.guest_segments(customer_order_summary(spark, tables_dir))


def repeat_guest_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly cohort retention of guests."""
    return A.repeat_guest_cohorts(order_latest_state(spark, tables_dir))


def item_pairs_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items ordered together, with confidence and lift."""
    return A.item_pairs_together(order_lines(spark, tables_dir))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and items per completed order, per hotel."""
    return A.basket_size_distribution(order_lines(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue by hotel and department with subtotals and a total."""
    return A.revenue_rollup(order_lines(spark, tables_dir))


def running_hotel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily hotel revenue with running and seven-day totals."""
    return A.running_hotel_revenue(order_lines(spark, tables_dir))


def stay_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of orders per room."""
    return A.stay_order_sessions(order_latest_state(spark, tables_dir))


def orders_with_hotel_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders with their hotel's name."""
    return H.attach_hotel_name(order_latest_state(spark, tables_dir), read_table(spark, tables_dir, "hotel_list"))


def order_consistency_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current orders whose fields contradict each other."""
    return Q.order_consistency_checks(order_latest_state(spark, tables_dir))


def duplicate_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders exported more than once."""
    return Q.duplicate_order_records(export_records(spark, tables_dir))


def export_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file record counts, time range and late records."""
    return Q.export_file_summary(export_records(spark, tables_dir))


def late_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that reached a file late."""
    return Q.late_order_records(export_records(spark, tables_dir))


def source_table_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the source tables' rules."""
    return Q.source_table_constraints(export_records(spark, tables_dir), read_table(spark, tables_dir, "hotel_list"))


def duplicate_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotels listed under several keys."""
    return H.duplicate_hotels(read_table(spark, tables_dir, "hotel_list"))


def seed_hotels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotel table after inserting new proposed names. The given table is
    left as it is; a working copy in the shared folder takes the new rows."""
    table = f"{run_dir(spark, 'hotels')}/hotel_list"
    hotels = read_table(spark, tables_dir, "hotel_list")
    hotels.select(F.col("hotel_seq").cast("bigint").alias("hotel_seq"), "hotel_name").write.parquet(table)
    return H.insert_hotels(table, spark.read.parquet(table), read_table(spark, tables_dir, "hotel_additions"))


def approx_distinct_guests_by_hotel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct guests per hotel."""
    return S.approx_distinct_guests_by_hotel(order_latest_state(spark, tables_dir))


def approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketched line-amount percentiles per department."""
    return S.approx_line_amount_quantiles(order_lines(spark, tables_dir))


def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items making up at least 0.1% of order lines."""
    return S.heavy_hitter_items(order_lines(spark, tables_dir))


def stratified_order_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable ten-percent sample of current orders."""
    return S.stratified_order_sample(order_latest_state(spark, tables_dir))


def room_service_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten suggested items per guest from past completed orders."""
    return recommend_items(order_lines(spark, tables_dir), k=10)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements restating each job, run by the tests on the same tables.

_LINES = f"WITH {sql_parts.order_lines_cte()}"
_LATEST = f"WITH {sql_parts.latest_state_cte()}"


def _lower_pct(col: str, p: float) -> str:
    return f"quantile_disc({col}, {p})"


HOTEL_WEEKLY_REVENUE_SQL = f"""{_LINES},
per_order AS (
  SELECT hotel_seq, date_trunc('week', reg_date)::DATE AS week_start, order_seq, count(*) AS lines,
         coalesce(sum(item_count), 0) AS items, coalesce(sum(result_price), 0) AS line_revenue,
         max(order_price) AS order_price
  FROM lines WHERE reg_date IS NOT NULL GROUP BY ALL
)
SELECT hotel_seq, week_start, count(*) AS orders, sum(lines)::BIGINT AS lines, sum(items)::BIGINT AS items,
       sum(line_revenue)::BIGINT AS line_revenue, coalesce(sum(order_price), 0)::BIGINT AS order_revenue
FROM per_order GROUP BY ALL"""

ITEM_SALES_BY_HOTEL_SQL = f"""{_LINES}
SELECT hotel_seq, item_seq, count(DISTINCT order_seq) AS orders,
       coalesce(sum(item_count), 0)::BIGINT AS quantity, coalesce(sum(free_count), 0)::BIGINT AS free_quantity,
       coalesce(sum(result_price), 0)::BIGINT AS revenue, min(reg_date) AS first_sold, max(reg_date) AS last_sold
FROM lines WHERE item_seq IS NOT NULL GROUP BY ALL"""

TOP_ITEMS_PER_HOTEL_SQL = f"""{_LINES},
sales AS (
  SELECT hotel_seq, item_seq, coalesce(sum(item_count), 0)::BIGINT AS quantity,
         coalesce(sum(result_price), 0)::BIGINT AS revenue
  FROM lines WHERE item_seq IS NOT NULL GROUP BY ALL
)
SELECT * FROM (
  SELECT hotel_seq, row_number() OVER (PARTITION BY hotel_seq ORDER BY quantity DESC, revenue DESC, item_seq)::INTEGER AS rank,
         item_seq, quantity, revenue
  FROM sales
) WHERE rank <= 10"""

DEPARTMENT_SERVICE_TIMES_SQL = f"""{_LINES}
SELECT department_seq, count(*) AS lines, avg(waiting_period) AS avg_waiting, avg(delay_period) AS avg_delay,
       avg(complete_period) AS avg_complete, {_lower_pct("complete_period", 0.5)} AS p50_complete,
       {_lower_pct("complete_period", 0.9)} AS p90_complete,
       count(*) FILTER (WHERE delay_period > 0) / NULLIF(count(delay_period), 0) AS delayed_share
FROM lines WHERE department_seq IS NOT NULL GROUP BY ALL"""

ORDER_STATUS_FUNNEL_SQL = f"""{_LATEST}
SELECT hotel_seq, count(*) AS orders,
       count(*) FILTER (WHERE status = 'COMPLETE') AS complete, count(*) FILTER (WHERE status = 'REFUSE') AS refused,
       count(*) FILTER (WHERE status = 'CANCEL') AS cancelled, count(*) FILTER (WHERE status = 'WAIT') AS waiting,
       count(*) FILTER (WHERE status = 'CHECK') AS checked,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('COMPLETE', 'REFUSE', 'CANCEL', 'WAIT', 'CHECK')) AS other,
       count(*) FILTER (WHERE status = 'COMPLETE') / count(*) AS completion_rate
FROM latest GROUP BY ALL"""

COMPLETION_LATENCY_PERCENTILES_SQL = f"""{_LATEST},
done AS (
  SELECT hotel_seq, date_diff('second', reg_date, complete_date) / 60.0 AS minutes FROM latest
  WHERE status = 'COMPLETE' AND reg_date IS NOT NULL AND complete_date IS NOT NULL AND complete_date >= reg_date
)
SELECT hotel_seq, count(*) AS orders, {_lower_pct("minutes", 0.5)} AS p50, {_lower_pct("minutes", 0.9)} AS p90,
       {_lower_pct("minutes", 0.99)} AS p99, max(minutes) AS max_minutes
FROM done GROUP BY ALL"""

COUPON_USAGE_SQL = f"""{_LINES}
SELECT coupon_seq, count(DISTINCT order_seq) AS orders, count(*) AS lines, count(DISTINCT hotel_seq) AS hotels,
       coalesce(sum(price::BIGINT * item_count) FILTER (WHERE price IS NOT NULL AND item_count IS NOT NULL), 0)::BIGINT AS gross,
       coalesce(sum(result_price) FILTER (WHERE price IS NOT NULL AND item_count IS NOT NULL), 0)::BIGINT AS charged,
       (coalesce(sum(price::BIGINT * item_count) FILTER (WHERE price IS NOT NULL AND item_count IS NOT NULL), 0)
        - coalesce(sum(result_price) FILTER (WHERE price IS NOT NULL AND item_count IS NOT NULL), 0))::BIGINT AS discount
FROM lines WHERE coupon_seq IS NOT NULL GROUP BY ALL"""

STAY_LENGTH_DISTRIBUTION_SQL = f"""{_LATEST},
stays AS (
  SELECT customer_seq, room_seq, check_in, max(hotel_seq) AS hotel_seq, max(check_out) AS check_out, count(*) AS orders
  FROM latest WHERE status = 'COMPLETE' AND check_in IS NOT NULL AND check_out IS NOT NULL GROUP BY ALL
)
SELECT hotel_seq, date_diff('day', check_in::DATE, check_out::DATE)::INTEGER AS nights, count(*) AS stays,
       sum(orders)::BIGINT AS orders
FROM stays GROUP BY ALL"""

SPEND_PER_VISITOR_BY_PARTY_SQL = f"""{_LATEST}
SELECT visit_adult_cnt AS adults, visit_child_cnt AS children, visit_baby_cnt AS babies, count(*) AS orders,
       sum(order_price)::BIGINT AS total_price, avg(order_price / visitor_cnt) AS avg_spend_per_visitor
FROM latest
WHERE status = 'COMPLETE' AND order_price > 0 AND visitor_cnt > 0 AND visit_adult_cnt IS NOT NULL
  AND visit_child_cnt IS NOT NULL AND visit_baby_cnt IS NOT NULL
GROUP BY ALL"""

HOURLY_ORDER_PROFILE_SQL = f"""{_LATEST}
SELECT hotel_seq, isodow(reg_date)::INTEGER AS day_of_week, hour(reg_date)::INTEGER AS hour, count(*) AS orders,
       count(*) FILTER (WHERE status = 'COMPLETE') AS completed
FROM latest WHERE reg_date IS NOT NULL GROUP BY ALL"""

ROOM_FLOOR_DEMAND_SQL = f"""{_LINES}
SELECT hotel_seq, room_building_seq, room_floor_seq, count(DISTINCT order_seq) AS orders,
       count(DISTINCT room_seq) AS rooms, coalesce(sum(result_price), 0)::BIGINT AS revenue
FROM lines GROUP BY ALL"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""{_LINES},
fav AS (
  SELECT customer_seq, arg_min(item_seq, (-qty, item_seq)) AS favourite_item FROM (
    SELECT customer_seq, item_seq, coalesce(sum(item_count), 0) AS qty FROM lines
    WHERE item_seq IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
)
SELECT g.customer_seq, orders, hotels, stays, spend, first_order, last_order, f.favourite_item FROM (
  SELECT customer_seq, count(DISTINCT order_seq) AS orders, count(DISTINCT hotel_seq) AS hotels,
         count(DISTINCT CASE WHEN check_in IS NOT NULL THEN (hotel_seq, room_seq, check_in) END) AS stays,
         coalesce(sum(result_price), 0)::BIGINT AS spend, min(reg_date) AS first_order, max(reg_date) AS last_order
  FROM lines GROUP BY ALL
) g LEFT JOIN fav f ON g.customer_seq IS NOT DISTINCT FROM f.customer_seq"""

REPEAT_GUEST_COHORTS_SQL = f"""{_LATEST},
months AS (
  SELECT DISTINCT customer_seq, date_trunc('month', reg_date)::DATE AS month FROM latest
  WHERE status = 'COMPLETE' AND reg_date IS NOT NULL
),
withc AS (SELECT *, min(month) OVER (PARTITION BY customer_seq) AS cohort_month FROM months),
counts AS (
  SELECT cohort_month, (date_diff('month', cohort_month, month))::INTEGER AS month_offset, count(*) AS guests
  FROM withc GROUP BY ALL
)
SELECT c.cohort_month, c.month_offset, c.guests, s.guests AS cohort_size, c.guests / s.guests AS retention
FROM counts c JOIN counts s ON c.cohort_month = s.cohort_month AND s.month_offset = 0"""

ITEM_PAIRS_TOGETHER_SQL = f"""{_LINES},
baskets AS (SELECT DISTINCT order_seq, item_seq FROM lines WHERE item_seq IS NOT NULL),
singles AS (SELECT item_seq, count(*) AS n FROM baskets GROUP BY ALL),
total AS (SELECT count(DISTINCT order_seq) AS n FROM baskets),
pairs AS (
  SELECT a.item_seq AS item_a, b.item_seq AS item_b, count(*) AS orders_both
  FROM baskets a JOIN baskets b ON a.order_seq IS NOT DISTINCT FROM b.order_seq AND a.item_seq < b.item_seq
  GROUP BY ALL
)
SELECT item_a, item_b, orders_both, sa.n AS orders_a, sb.n AS orders_b, orders_both / sa.n AS confidence,
       orders_both * (SELECT n FROM total) / (sa.n * sb.n) AS lift
FROM pairs JOIN singles sa ON sa.item_seq = item_a JOIN singles sb ON sb.item_seq = item_b"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""{_LINES},
per_order AS (
  SELECT hotel_seq, order_seq, count(*) AS lines, coalesce(sum(item_count), 0) AS items FROM lines GROUP BY ALL
)
SELECT hotel_seq, lines::BIGINT AS lines, count(*) AS orders, avg(items) AS avg_items FROM per_order GROUP BY ALL"""

REVENUE_ROLLUP_SQL = f"""{_LINES}
SELECT CASE grouping(hotel_seq, department_seq) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END::INTEGER AS level,
       hotel_seq, department_seq, coalesce(sum(result_price), 0)::BIGINT AS revenue, count(*) AS lines,
       count(DISTINCT order_seq) AS orders
FROM lines GROUP BY ROLLUP (hotel_seq, department_seq)"""

RUNNING_HOTEL_REVENUE_SQL = f"""{_LINES},
daily AS (
  SELECT hotel_seq, reg_date::DATE AS day, coalesce(sum(result_price), 0)::BIGINT AS day_revenue
  FROM lines WHERE reg_date IS NOT NULL GROUP BY ALL
)
SELECT hotel_seq, day, day_revenue,
       sum(day_revenue) OVER (PARTITION BY hotel_seq ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_revenue,
       sum(day_revenue) OVER (PARTITION BY hotel_seq ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)::BIGINT AS rolling_7d
FROM daily"""

STAY_ORDER_SESSIONS_SQL = f"""{_LATEST},
flagged AS (
  SELECT *, CASE WHEN lag(reg_date) OVER w IS NULL
                   OR date_diff('second', lag(reg_date) OVER w, reg_date) > 3600 THEN 1 ELSE 0 END AS starts
  FROM latest WHERE reg_date IS NOT NULL
  WINDOW w AS (PARTITION BY room_seq ORDER BY reg_date, order_seq)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY room_seq ORDER BY reg_date, order_seq ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT room_seq, min(reg_date) AS session_start, max(reg_date) AS session_end, count(*) AS orders,
       arg_min(order_seq, (reg_date, order_seq)) AS first_order_seq,
       count(*) FILTER (WHERE status = 'COMPLETE') AS completed
FROM numbered GROUP BY room_seq, session"""

ORDERS_WITH_HOTEL_NAME_SQL = f"""{_LATEST}
SELECT order_seq, l.hotel_seq, h.hotel_name, status, order_price, reg_date
FROM latest l LEFT JOIN hotel_list h ON l.hotel_seq = h.hotel_seq"""

DUPLICATE_ORDER_RECORDS_SQL = """
WITH exact AS (SELECT *, count(*) AS n FROM hotel_order GROUP BY ALL)
SELECT order_seq, sum(n)::BIGINT AS records, count(DISTINCT source_file) AS files,
       (sum(n) - count(*))::BIGINT AS exact_repeats, list_sort(list(DISTINCT status)) AS statuses
FROM exact GROUP BY order_seq HAVING sum(n) >= 2"""

_LAST_EVENT = "greatest(" + ", ".join(
    sql_parts.ts_sql(c) for c in ("reg_date", "check_date", "refuse_date", "complete_date")
) + ")"

LATE_ORDER_RECORDS_SQL = f"""
WITH r AS (SELECT *, {sql_parts.file_date_sql()} AS file_date, {_LAST_EVENT} AS last_event FROM hotel_order)
SELECT order_seq, source_file, status, last_event, date_diff('day', last_event::DATE, file_date)::INTEGER AS days_late
FROM r WHERE last_event < file_date::TIMESTAMP - INTERVAL 8 DAYS"""

STRATIFIED_ORDER_SAMPLE_SQL = f"""{_LATEST}
SELECT order_seq, hotel_seq, customer_seq, status, order_price, reg_date FROM latest
WHERE ('0x' || substr(md5('42:' || order_seq::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.1"""

DUPLICATE_HOTELS_SQL = f"""
WITH k AS (
  SELECT hotel_seq, hotel_name,
         trim(regexp_replace(lower(nfc_normalize(hotel_name)), '{sql_parts.UNICODE_WS}', ' ', 'g'), ' ') AS match_key
  FROM hotel_list
)
SELECT match_key, list_sort(list(hotel_seq::BIGINT)) AS hotel_seqs, count(*) AS hotels,
       arg_min(hotel_name, hotel_seq) AS canonical_name
FROM k WHERE match_key IS NOT NULL GROUP BY match_key HAVING count(*) >= 2"""

SEED_HOTELS_SQL = """
WITH listed AS (SELECT hotel_seq::BIGINT AS hotel_seq, hotel_name FROM hotel_list),
keys AS (SELECT DISTINCT lower(rtrim(hotel_name, ' ')) AS k FROM listed),
props AS (
  SELECT addition_id, hotel_name, requested_at, lower(rtrim(hotel_name, ' ')) AS k FROM hotel_additions
  WHERE hotel_name IS NOT NULL AND lower(rtrim(hotel_name, ' ')) <> ''
),
firsts AS (
  SELECT k, arg_min(hotel_name, (requested_at, addition_id)) AS hotel_name,
         min((requested_at, addition_id)) AS first_req
  FROM props GROUP BY k
),
fresh AS (SELECT * FROM firsts WHERE k NOT IN (SELECT k FROM keys))
SELECT hotel_seq, hotel_name, false AS is_new FROM listed
UNION ALL
SELECT (SELECT coalesce(max(hotel_seq), 0) FROM listed) + row_number() OVER (ORDER BY first_req) AS hotel_seq,
       hotel_name, true AS is_new
FROM fresh"""

_ORDER_NN = ["order_seq", "hotel_seq", "room_seq", "customer_seq", "status"]
_CAST_RULES = [(c, sql_parts.int_sql(c)) for c in INTEGER_COLUMNS] + [(c, sql_parts.ts_sql(c)) for c in TIMESTAMP_COLUMNS]

SOURCE_TABLE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'hotel_order' AS table_name, '{c}' AS column_name, 'not_null' AS rule, "
     f"count(*) FILTER (WHERE {c} IS NULL OR {c} = '\\N') AS violations FROM hotel_order" for c in _ORDER_NN]
    + ["SELECT 'hotel_order', 'order_seq', 'unique_key', count(*) - count(DISTINCT order_seq) FROM hotel_order"]
    + [f"SELECT 'hotel_order', '{c}', 'max_length', count(*) FILTER (WHERE {c} <> '\\N' AND length({c}) > {n}) "
       f"FROM hotel_order" for c, n in (("status", 15), ("room_name", 20))]
    + [f"SELECT 'hotel_order', '{c}', 'castable', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> '\\N' AND "
       f"({expr}) IS NULL) FROM hotel_order" for c, expr in _CAST_RULES]
    + ["SELECT 'hotel_list', 'hotel_seq', 'not_null', count(*) FILTER (WHERE hotel_seq IS NULL) FROM hotel_list",
       "SELECT 'hotel_list', 'hotel_name', 'not_null', count(*) FILTER (WHERE hotel_name IS NULL OR hotel_name = '\\N') "
       "FROM hotel_list",
       "SELECT 'hotel_list', 'hotel_seq', 'unique_key', count(*) - count(DISTINCT hotel_seq) FROM hotel_list",
       "SELECT 'hotel_list', 'hotel_name', 'max_length', count(*) FILTER (WHERE hotel_name <> '\\N' AND "
       "length(hotel_name) > 100) FROM hotel_list"]
)

EXPORT_FILE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT source_file, order_seq, status, {sql_parts.file_date_sql()} AS file_date, {_LAST_EVENT} AS last_event,
         {sql_parts.ts_sql("reg_date")} AS reg_ts, contents
  FROM hotel_order
),
bad AS (
  SELECT source_file, count(*) AS unparsable FROM (
    SELECT source_file, {sql_parts.repaired_sql()} AS t FROM hotel_order WHERE status = 'COMPLETE'
  ) x
  WHERE NOT coalesce(CASE WHEN t IS NOT NULL AND json_valid(t) THEN
        json_type(t) = 'OBJECT' OR (json_type(t) = 'ARRAY' AND json_array_length(t) > 0
        AND NOT list_bool_or(list_transform(json_extract(t, '$[*]'), lambda x: json_type(x) <> 'OBJECT'))) END, false)
  GROUP BY source_file
)
SELECT r.source_file, any_value(file_date) AS file_date, count(*) AS records, count(DISTINCT order_seq) AS orders,
       count(*) FILTER (WHERE status = 'COMPLETE') AS complete, coalesce(any_value(bad.unparsable), 0) AS unparsable,
       min(reg_ts) AS min_reg_date, max(reg_ts) AS max_reg_date,
       count(*) FILTER (WHERE last_event < file_date::TIMESTAMP - INTERVAL 8 DAYS) AS late
FROM r LEFT JOIN bad ON r.source_file = bad.source_file GROUP BY r.source_file"""

ITEM_NAME_VARIANTS_SQL = f"""{_LINES},
named AS (
  SELECT item_seq, item_name,
         trim(regexp_replace(nfc_normalize(item_name), '{sql_parts.UNICODE_WS}', ' ', 'g'), ' ') AS norm
  FROM lines WHERE item_seq IS NOT NULL
),
best AS (
  SELECT item_seq, arg_min(norm, (-n, norm)) AS canonical_name FROM (
    SELECT item_seq, norm, count(*) AS n FROM named WHERE norm IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
),
per AS (
  SELECT item_seq, count(*) AS lines, list_sort(list(DISTINCT item_name) FILTER (WHERE item_name IS NOT NULL)) AS names
  FROM named GROUP BY ALL
)
SELECT per.item_seq, lines, len(names)::BIGINT AS variants, names, canonical_name
FROM per LEFT JOIN best ON per.item_seq = best.item_seq"""

ITEM_PRICE_HISTORY_SQL = f"""{_LINES},
f AS (
  SELECT item_seq, price, reg_date, order_seq, line_no,
         CASE WHEN lag(price) OVER w IS NULL OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS starts
  FROM lines WHERE item_seq IS NOT NULL AND price IS NOT NULL AND reg_date IS NOT NULL
  WINDOW w AS (PARTITION BY item_seq ORDER BY reg_date, order_seq, line_no)
),
n AS (
  SELECT *, sum(starts) OVER (PARTITION BY item_seq ORDER BY reg_date, order_seq, line_no ROWS UNBOUNDED PRECEDING) AS period_no
  FROM f
),
p AS (
  SELECT item_seq, period_no::INTEGER AS period_no, min(reg_date) AS valid_from, any_value(price) AS price,
         count(*) AS lines
  FROM n GROUP BY ALL
)
SELECT item_seq, period_no, valid_from, price,
       lead(valid_from) OVER (PARTITION BY item_seq ORDER BY period_no) AS valid_to, lines
FROM p"""

HEAVY_HITTER_ITEMS_SQL = f"""{_LINES},
c AS (SELECT item_seq, count(*) AS lines_estimate FROM lines WHERE item_seq IS NOT NULL GROUP BY ALL)
SELECT * FROM c WHERE lines_estimate >= 0.001 * (SELECT count(*) FROM lines WHERE item_seq IS NOT NULL)"""

ORDER_CONSISTENCY_CHECKS_SQL = f"""WITH {sql_parts.order_lines_cte()},
charged AS (
  SELECT order_seq, coalesce(sum(result_price::BIGINT) FILTER (WHERE item_count > 0 AND result_price IS NOT NULL), 0) AS c
  FROM lines GROUP BY order_seq
),
o AS (SELECT l.*, charged.c FROM latest l LEFT JOIN charged ON l.order_seq = charged.order_seq)
SELECT order_seq, 'price_mismatch' AS rule FROM o
  WHERE status = 'COMPLETE' AND order_price IS NOT NULL AND c IS NOT NULL AND order_price <> c
UNION ALL SELECT order_seq, 'party_mismatch' FROM o
  WHERE visitor_cnt <> visit_adult_cnt + visit_child_cnt + visit_baby_cnt
UNION ALL SELECT order_seq, 'no_visitors' FROM o WHERE visitor_cnt = 0
UNION ALL SELECT order_seq, 'checkout_before_checkin' FROM o WHERE check_out < check_in
UNION ALL SELECT order_seq, 'completed_before_placed' FROM o WHERE complete_date < reg_date"""


def menu_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel and item: lines, canonical name, latest unit price."""
    return A.menu_catalogue(order_lines(spark, tables_dir))


MENU_CATALOGUE_SQL = f"""{_LINES},
named AS (
  SELECT hotel_seq, item_seq,
         trim(regexp_replace(nfc_normalize(item_name), '{sql_parts.UNICODE_WS}', ' ', 'g'), ' ') AS norm, count(*) AS n
  FROM lines WHERE item_seq IS NOT NULL AND item_name IS NOT NULL GROUP BY ALL
),
best AS (SELECT hotel_seq, item_seq, arg_min(norm, (-n, norm)) AS canonical_name FROM named GROUP BY ALL),
stats AS (
  SELECT hotel_seq, item_seq, count(*) AS lines, max(reg_date) AS last_sold
  FROM lines WHERE item_seq IS NOT NULL GROUP BY ALL
),
priced AS (
  SELECT hotel_seq, item_seq, price AS last_price FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_seq, item_seq
                                 ORDER BY reg_date DESC NULLS LAST, order_seq DESC NULLS LAST, line_no DESC) AS rn
    FROM lines WHERE item_seq IS NOT NULL AND price IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.hotel_seq, s.item_seq, lines, canonical_name, p.last_price, last_sold
FROM stats s
LEFT JOIN best b ON s.hotel_seq IS NOT DISTINCT FROM b.hotel_seq AND s.item_seq = b.item_seq
LEFT JOIN priced p ON s.hotel_seq IS NOT DISTINCT FROM p.hotel_seq AND s.item_seq = p.item_seq"""
