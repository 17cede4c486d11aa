"""Column lists and Spark schemas of the order export, its items and derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the order table as exported, in export order.
ORDER_COLUMNS = [
    "order_seq", "hotel_seq", "room_seq", "customer_seq", "order_price", "status", "contents",
    "reg_date", "check_date", "refuse_date", "complete_date", "room_building_seq", "room_floor_seq",
    "room_name", "customer_name", "visitor_cnt", "visit_adult_cnt", "visit_child_cnt",
    "visit_baby_cnt", "check_in", "check_out", "check_out_expected",
]

# Integer columns of the order table (cast from text, fractions truncated).
INTEGER_COLUMNS = [
    "order_seq", "hotel_seq", "room_seq", "customer_seq", "order_price", "room_building_seq",
    "room_floor_seq", "visitor_cnt", "visit_adult_cnt", "visit_child_cnt", "visit_baby_cnt",
]

# Timestamp columns of the order table ('yyyy-MM-dd HH:mm:ss', no zone).
TIMESTAMP_COLUMNS = [
    "reg_date", "check_date", "refuse_date", "complete_date", "check_in", "check_out",
    "check_out_expected",
]

# Columns the weekly job drops before it parses contents.
UNUSED_COLUMNS = ["room_name", "customer_name", "refuse_date"]

# The export's marker for SQL NULL.
NULL_MARKER = "\\N"

# Every export cell arrives as text; one declared schema for all files.
RAW_ORDER_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ORDER_COLUMNS])

# JSON item object inside `contents`: key, type and output column.
ITEM_FIELDS = [
    ("orderType", T.StringType(), "order_type"),
    ("itemSeq", T.IntegerType(), "item_seq"),
    ("count", T.IntegerType(), "item_count"),
    ("itemName", T.StringType(), "item_name"),
    ("departmentSeq", T.IntegerType(), "department_seq"),
    ("price", T.IntegerType(), "price"),
    ("waitingPeriod", T.IntegerType(), "waiting_period"),
    ("delayPeriod", T.IntegerType(), "delay_period"),
    ("freeCount", T.IntegerType(), "free_count"),
    ("couponSeq", T.IntegerType(), "coupon_seq"),
    ("resultPrice", T.IntegerType(), "result_price"),
    ("completePeriod", T.IntegerType(), "complete_period"),
]

ITEM_SCHEMA = T.StructType([T.StructField(k, t, True) for k, t, _ in ITEM_FIELDS])
ITEMS_SCHEMA = T.ArrayType(ITEM_SCHEMA, True)

# Output order of the item fields on an order-item row (orderType is not kept).
ITEM_OUTPUT = [(k, c) for k, _, c in ITEM_FIELDS if k != "orderType"]

# Columns of the order-item feature table, in order.
ORDER_ITEM_FEATURE_COLUMNS = [
    "order_seq", "hotel_seq", "room_seq", "customer_seq", "order_price", "status", "reg_date",
    "check_date", "complete_date", "room_building_seq", "room_floor_seq", "visitor_cnt",
    "visit_adult_cnt", "visit_child_cnt", "visit_baby_cnt", "check_in", "check_out",
    "check_out_expected", "item_seq", "item_name", "item_count", "department_seq", "price",
    "waiting_period", "delay_period", "free_count", "coupon_seq", "result_price",
    "complete_period", "stay_period", "avg_spending_per_visitor",
]

# The declared order feature view: key, event time, created time, features by type.
FEATURE_VIEW_KEY = ["order_seq", "item_seq"]
FEATURE_VIEW_EVENT_TIME = "reg_date"
FEATURE_VIEW_CREATED_TIME = "check_date"
FEATURE_VIEW_TTL_SECONDS = 24 * 3600
FEATURE_VIEW_FEATURES = [
    ("room_seq", "bigint"), ("customer_seq", "bigint"), ("order_price", "float"),
    ("status", "string"), ("room_building_seq", "bigint"), ("room_floor_seq", "bigint"),
    ("visitor_cnt", "bigint"), ("visit_adult_cnt", "bigint"), ("visit_child_cnt", "bigint"),
    ("visit_baby_cnt", "bigint"), ("check_in", "timestamp_ntz"), ("check_out", "timestamp_ntz"),
    ("check_out_expected", "timestamp_ntz"), ("item_name", "string"), ("item_count", "bigint"),
    ("department_seq", "bigint"), ("price", "float"), ("waiting_period", "bigint"),
    ("delay_period", "bigint"), ("free_count", "float"), ("coupon_seq", "bigint"),
    ("result_price", "float"), ("complete_period", "float"),
]

# Columns that training needs from a labelled file.
LABELLED_COLUMNS = {"PassengerId": "bigint", "Pclass": "int", "Sex": "string", "Age": "double", "Fare": "double",
                    "Survived": "int"}

# Training rows: features in model order, and the label.
TRAINING_FEATURES = ["Pclass", "Age", "Fare", "Sex"]
TRAINING_LABEL = "Survived"
