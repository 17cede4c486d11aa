"""Training data for the room-service recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from concierge.operators import recommend
from concierge.operators.ml import ModelStore
from concierge.operators.ranking import train_ranking
from concierge.plans import sql_parts
from concierge.plans.orders import order_lines
from concierge.workspace import stable_dir


def recommendation_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each paid order against its hotel's menu at that time, labelled."""
    return recommend.training_rows(order_lines(spark, tables_dir))


def train_recommendation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and register the menu ranking; every later order's menu, ranked."""
    store = ModelStore(spark, stable_dir(spark, "menu-ranking", tables_dir))
    return train_ranking(recommendation_training_set(spark, tables_dir), store)


def recommender_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hotel, how often recommendations and bestsellers hit later orders."""
    return recommend.backtest(order_lines(spark, tables_dir))


#: The same rows in DuckDB's SQL: every order against all earlier ones.
RECOMMENDATION_TRAINING_SET_SQL = f"""WITH {sql_parts.order_lines_cte()},
held AS (
  SELECT DISTINCT order_seq, hotel_seq, customer_seq, reg_date, item_seq FROM lines
  WHERE order_price > 0 AND item_count IS NOT NULL AND hotel_seq IS NOT NULL AND customer_seq IS NOT NULL
    AND item_seq IS NOT NULL AND reg_date IS NOT NULL
),
o AS (SELECT DISTINCT order_seq, hotel_seq, customer_seq, reg_date FROM held)
SELECT o.order_seq, e.item_seq, o.hotel_seq, o.customer_seq, o.reg_date,
       EXISTS (SELECT 1 FROM held h WHERE h.order_seq = o.order_seq AND h.item_seq = e.item_seq) AS ordered,
       (SELECT count(*) FROM o p WHERE p.hotel_seq = o.hotel_seq AND p.reg_date < o.reg_date) AS hotel_orders,
       count(*) AS item_orders, count(*) FILTER (WHERE e.customer_seq = o.customer_seq) AS guest_item_orders,
       (SELECT count(*) FROM o p WHERE p.customer_seq = o.customer_seq AND p.reg_date < o.reg_date) AS guest_orders
FROM o JOIN held e ON e.hotel_seq = o.hotel_seq AND e.reg_date < o.reg_date
GROUP BY o.order_seq, e.item_seq, o.hotel_seq, o.customer_seq, o.reg_date"""
