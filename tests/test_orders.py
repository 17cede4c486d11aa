"""The weekly order job on hand-made records with known answers."""

from concierge.functions.casts import to_int, to_timestamp
from concierge.operators import orders as O
from tests.helpers import records_df, record

# Made-up orders covering each parsing rule; item names are invented.
GOLDEN = [
    record(1, contents='[{"itemSeq":1,"count":1,"freeCount":1,"completePeriod":10},{"itemSeq":2,"count":2}]'),
    record(2, visitors="0", contents='{"itemSeq":3,"count":1,"completePeriod":20}', check_out="\\N",
           complete_date="\\N"),
    record(3, price="0", contents='{"itemSeq":4,"count":1,"completePeriod":30}'),
    record(4, contents='{"itemSeq":5,"completePeriod":40}'),
    record(5, contents='"{""itemSeq"":6,""count"":1,""itemName"":""생수\n 2병"",""completePeriod"":50}"'),
    record(6, status="REFUSE", contents='{"itemSeq":7,"count":1,"completePeriod":1}'),
    record(7, contents='[{"itemSeq":'),
    record(8, contents="\\N"),
    record(9, contents='{"itemSeq":8,"count":1,"itemName":""}'),
    record(10, contents="42"),
    record(11, contents='{"itemSeq":9,"count":1} x'),
]


def test_golden_orders(spark):
    out = O.order_item_features(records_df(spark, GOLDEN)).orderBy("order_seq", "item_seq").collect()
    assert [(r.order_seq, r.item_seq) for r in out] == [(1, 1), (1, 2), (2, 3), (5, 6)]
    by_item = {r.item_seq: r for r in out}
    assert by_item[2].free_count == 0 and by_item[2].complete_period == 30.0
    assert by_item[1].stay_period == 1 and abs(by_item[1].avg_spending_per_visitor - 1500.0) < 1e-6
    assert by_item[3].stay_period is None and by_item[3].avg_spending_per_visitor is None
    assert by_item[3].complete_date is None
    assert by_item[6].item_name == "생수 2병"


def test_stage_counts_golden(spark):
    row = O.stage_counts(records_df(spark, GOLDEN)).first()
    assert (row.loaded, row.complete, row.exploded, row.output) == (11, 10, 6, 4)
    assert row.unparsable == 5 and row.output_orders == 3


def test_median_over_completed_items_before_paid_filter(spark):
    row = O.complete_period_median(records_df(spark, GOLDEN)).first()
    assert row.median_complete_period == 30.0
    assert (row.non_null, row.nulls) == (5, 1)


def test_malformed_reasons(spark):
    rows = O.malformed_contents(records_df(spark, GOLDEN)).collect()
    reasons = {r.order_seq: r.reason for r in rows}
    assert reasons == {7: "invalid", 8: "missing", 9: "invalid", 10: "not_items", 11: "invalid"}


def test_array_with_non_object_and_blank(spark):
    rows = [
        record(1, contents='[{"itemSeq":1,"count":1}, 5]'),
        record(2, contents="   "),
        record(3, contents="[]"),
        record(4, contents='[{"ItemSeq":1,"count":2,"price":3000000000}]'),
        record(5, contents=None),
    ]
    df = records_df(spark, rows)
    reasons = {r.order_seq: r.reason for r in O.malformed_contents(df).collect()}
    assert reasons == {1: "not_items", 2: "missing", 3: "not_items", 5: "missing"}
    items = O.completed_items(df).collect()
    assert len(items) == 1 and items[0].item_seq is None and items[0].price is None and items[0].item_count == 2


def test_lenient_keeps_empty_names(spark):
    df = records_df(spark, GOLDEN)
    strict = {r.order_seq for r in O.order_item_features(df).collect()}
    lenient = O.order_item_features(df, lenient=True).collect()
    assert strict <= {r.order_seq for r in lenient}
    assert 9 in {r.order_seq for r in lenient}


def test_casts(spark):
    df = spark.createDataFrame(
        [("12500.5", "2024-01-01 10:00:00"), ("N/A", "0000-00-00 00:00:00"), ("3000000000", "2024-01-01"),
         ("-3.7", "2024-02-30 10:00:00"), ("\\N", "\\N")],
        "n string, t string",
    )
    rows = df.select(to_int("n").alias("i"), to_timestamp("t").alias("ts")).collect()
    assert [r.i for r in rows] == [12500, None, None, -3, None]
    assert [r.ts is not None for r in rows] == [True, False, False, False, False]


def test_only_csv_files_and_exact_status(spark):
    rows = [
        record(1, contents='{"itemSeq":1,"count":1}', source_file="a_20240102.CSV"),
        record(2, contents='{"itemSeq":1,"count":1}', source_file="a_20240102.csv.bak"),
        record(3, contents='{"itemSeq":1,"count":1}', status="complete"),
        record(4, contents='{"itemSeq":1,"count":1}', status="COMPLETE "),
        record(5, contents='{"itemSeq":1,"count":1,"completePeriod":5}'),
    ]
    out = O.order_item_features(O.from_csv_files(records_df(spark, rows))).collect()
    assert [r.order_seq for r in out] == [5]


def test_weekly_job_has_no_python_in_the_plan(spark):
    plan = O.order_item_features(records_df(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_preview_is_first_by_order(spark):
    rows = [record(i, contents='{"itemSeq":1,"count":1}') for i in range(30, 0, -1)]
    out = O.preview_contents(records_df(spark, rows), 20).collect()
    assert sorted(r.order_seq for r in out) == list(range(1, 21))
    assert all(len(r["items"]) == 1 for r in out)


def test_one_json_value_with_any_white_space_before_it(spark):
    from concierge.functions.casts import to_int
    from concierge.functions.contents import with_parsed_items

    cells = ['{"itemSeq":1,"count":1}', '\n\t [{"itemSeq":1,"count":1}]', '{"itemSeq":1,"count":1},"x":2', '{"itemSeq":1} {"itemSeq":2}',
             '{"itemSeq":1},{"itemSeq":2}', "[]"]
    table = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "id int, contents string")
    for lenient in (False, True):
        rows = with_parsed_items(table, lenient=lenient).orderBy("id").collect()
        assert [len(r["items"]) for r in rows] == [1, 1, 0, 0, 0, 0]
    numbers = spark.createDataFrame([("12d",), ("7f",), ("12.9",), (" 5 ",), ("1e3",)], "t string").select(to_int("t")).collect()
    assert [r[0] for r in numbers] == [None, None, 12, 5, 1000]
