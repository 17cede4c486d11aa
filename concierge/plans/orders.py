"""Order jobs over the order export table (``hotel_order``: one row per
exported record, every cell as decoded CSV text, plus ``source_file``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from concierge.operators import current, orders
from concierge.operators.current import ORDER_LINE_COLUMNS
from concierge.plans import sql_parts
from concierge.schemas import ORDER_ITEM_FEATURE_COLUMNS
from concierge.sources.tables import read_table, spread


def export_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All export records, any file name."""
    return spread(read_table(spark, tables_dir, "hotel_order"))


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of files whose name ends in '.csv'; repeats all kept."""
    return orders.from_csv_files(export_records(spark, tables_dir))


def order_item_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per item of each completed, paid order, with the median
    completion time filled in, stay length and spend per visitor."""
    return orders.order_item_features(csv_records(spark, tables_dir))


def order_item_features_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``order_item_features``, but contents are repaired only when the
    raw text does not parse, so valid JSON the repair would break survives."""
    return orders.order_item_features(csv_records(spark, tables_dir), lenient=True)


def order_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of one weekly run, one row."""
    return orders.stage_counts(csv_records(spark, tables_dir))


def preview_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 parsed item arrays of completed records by order_seq."""
    return orders.preview_contents(csv_records(spark, tables_dir), 20)


def complete_period_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lower median the weekly job imputes, with counts."""
    return orders.complete_period_median(csv_records(spark, tables_dir))


def approx_complete_period_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The median from the quantile sketch, within 1% in rank."""
    return orders.approx_complete_period_median(csv_records(spark, tables_dir), 0.01)


def malformed_contents_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed records whose contents yields no item, with the reason."""
    return orders.malformed_contents(csv_records(spark, tables_dir))


def order_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's latest known record, typed, with its file and record count."""
    return current.order_latest_state(export_records(spark, tables_dir))


def order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item lines of completed current orders."""
    return current.order_lines(order_latest_state(spark, tables_dir))


def write_order_lines(spark: SparkSession, tables_dir: str, path: str, mode: str = "errorifexists") -> str:
    """Materialise the order lines once, partitioned by month of placement,
    so that every report over lines reads Parquet (a month filter prunes
    folders) instead of rebuilding the current-orders table. The report
    functions in ``concierge.operators.analytics`` take that table as is."""
    lines = order_lines(spark, tables_dir).withColumn(
        "reg_month", F.date_format("reg_date", "yyyy-MM")
    )
    lines.repartition("reg_month").write.mode(mode).partitionBy("reg_month").parquet(path)
    return path


# ---------------------------------------------------------------- reference SQL
# DuckDB statements restating each job, run by the tests on the same tables.

_FEATURE_COLUMNS = ", ".join(ORDER_ITEM_FEATURE_COLUMNS)


def _features_sql(lenient: bool) -> str:
    return f"""WITH {sql_parts.features_items_cte(lenient)},
median AS (SELECT quantile_disc(complete_period, 0.5) AS m FROM features_items)
SELECT {_FEATURE_COLUMNS} FROM (
  SELECT * REPLACE (coalesce(complete_period::DOUBLE, (SELECT m FROM median)::DOUBLE) AS complete_period),
         date_diff('day', check_in::DATE, check_out::DATE)::INTEGER AS stay_period,
         (order_price / NULLIF(visitor_cnt, 0))::FLOAT AS avg_spending_per_visitor
  FROM features_items
) WHERE item_count IS NOT NULL AND order_price > 0"""


ORDER_ITEM_FEATURES_SQL = _features_sql(False)
ORDER_ITEM_FEATURES_LENIENT_SQL = _features_sql(True)

COMPLETE_PERIOD_MEDIAN_SQL = f"""WITH {sql_parts.features_items_cte(False)}
SELECT quantile_disc(complete_period, 0.5)::DOUBLE AS median_complete_period,
       count(complete_period) AS non_null, count(*) - count(complete_period) AS nulls
FROM features_items"""

ORDER_LATEST_STATE_SQL = f"""WITH {sql_parts.latest_state_cte()}
SELECT * FROM latest"""

ORDER_LINES_SQL = f"""WITH {sql_parts.order_lines_cte()}
SELECT {", ".join(ORDER_LINE_COLUMNS)} FROM lines"""

_RAW_BLANK = f"(NULLIF(contents, '\\N') IS NULL OR regexp_replace(contents, '{sql_parts.UNICODE_WS}', '', 'g') = '')"

MALFORMED_CONTENTS_REPORT_SQL = f"""
WITH c AS (
  SELECT {sql_parts.int_sql("order_seq")} AS order_seq, source_file, contents, {sql_parts.repaired_sql()} AS t,
         {_RAW_BLANK} AS blank
  FROM hotel_order WHERE source_file LIKE '%.csv' AND status = 'COMPLETE'
),
k AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN json_type(t) END AS jt FROM c
),
r AS (
  SELECT order_seq, source_file,
    CASE WHEN blank THEN 'missing'
         WHEN jt IS NULL THEN 'invalid'
         WHEN jt = 'OBJECT' THEN NULL
         WHEN jt = 'ARRAY' AND json_array_length(t) > 0
              AND NOT list_bool_or(list_transform(json_extract(t, '$[*]'), lambda x: json_type(x) <> 'OBJECT')) THEN NULL
         ELSE 'not_items' END AS reason,
    contents
  FROM k
)
SELECT * FROM r WHERE reason IS NOT NULL"""

ORDER_STAGE_COUNTS_SQL = f"""WITH {sql_parts.features_items_cte(False)},
loaded AS (SELECT count(*) AS loaded, count(*) FILTER (WHERE status = 'COMPLETE') AS complete
           FROM hotel_order WHERE source_file LIKE '%.csv'),
bad AS (SELECT count(*) AS unparsable FROM ({MALFORMED_CONTENTS_REPORT_SQL})),
ex AS (SELECT count(*) AS exploded FROM features_items),
outp AS (SELECT count(*) AS output, count(DISTINCT order_seq) AS output_orders FROM features_items
         WHERE item_count IS NOT NULL AND order_price > 0)
SELECT loaded, complete, unparsable, exploded, output, output_orders FROM loaded, bad, ex, outp"""
