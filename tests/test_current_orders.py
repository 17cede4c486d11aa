"""The current-orders table: choice rule, order independence, idempotent upserts."""

from pyspark.sql import functions as F

from concierge.operators import current as C
from concierge.plans.current_orders import read_current_orders, upsert_current_orders
from tests.helpers import record, records_df


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


RECORDS = [
    record(1, status="WAIT", contents='{"itemSeq":1,"count":1}', source_file="x/hotel_order_20240102.csv",
           complete_date="\\N"),
    record(1, status="COMPLETE", contents='{"itemSeq":1,"count":1}', source_file="x/hotel_order_20240109.csv"),
    record(1, status="COMPLETE", contents='{"itemSeq":1,"count":1}', source_file="x/hotel_order_20240109.csv"),
    record(2, status="REFUSE", source_file="x/hotel_order_20240109.csv", refuse_date="2024-01-01 11:00:00",
           complete_date="\\N"),
    record(2, status="CANCEL", source_file="x/hotel_order_20240109.csv", refuse_date="2024-01-01 10:30:00",
           complete_date="\\N"),
    record(3, status="COMPLETE", source_file="x/hotel_order_20240116.CSV"),
    record("N/A", status="COMPLETE", source_file="x/hotel_order_20240116.csv"),
]


def test_latest_record_rules(spark):
    out = {r.order_seq: r for r in C.order_latest_state(records_df(spark, RECORDS)).collect()}
    assert set(out) == {1, 2}
    assert out[1].status == "COMPLETE" and out[1].record_count == 3
    assert out[1].latest_file == "x/hotel_order_20240109.csv"
    assert out[2].status == "REFUSE" and out[2].refuse_date is not None


def test_upserts_in_any_order_and_twice(spark, tmp_path):
    df = records_df(spark, RECORDS)
    want = C.order_latest_state(df)
    files = [r.source_file for r in df.select("source_file").distinct().collect()]
    for name, order in (("a", files), ("b", list(reversed(files)))):
        table = str(tmp_path / name)
        for f in order + order:
            upsert_current_orders(spark, df.where(F.col("source_file") == f), table)
        same(read_current_orders(spark, table), want)


def test_order_lines_number_items(spark):
    rows = [record(1, contents='[{"itemSeq":5,"count":1,"orderType":"AMENITY"},{"itemSeq":6}]'),
            record(2, contents="42")]
    lines = C.order_lines(C.order_latest_state(records_df(spark, rows))).orderBy("line_no").collect()
    assert [(r.order_seq, r.line_no, r.item_seq, r.order_type) for r in lines] == [
        (1, 1, 5, "AMENITY"), (1, 2, 6, None)
    ]


def test_materialised_lines_feed_reports(spark, sf001, tmp_path):
    from concierge.operators import analytics as A
    from concierge.plans import orders as P

    path = P.write_order_lines(spark, sf001, str(tmp_path / "lines"))
    stored = spark.read.parquet(path).drop("reg_month")
    same(A.hotel_weekly_revenue(stored), A.hotel_weekly_revenue(P.order_lines(spark, sf001)))


def test_an_interrupted_upsert_can_be_repeated(spark, monkeypatch, tmp_path):
    import pytest

    from concierge.plans import current_orders as P

    table, write = str(tmp_path / "current"), P.write_batch
    first = records_df(spark, [record(1, source_file="a_20240102.csv")])
    again = records_df(spark, [record(1, source_file="b_20240109.csv")])
    P.upsert_current_orders(spark, first, table)

    def stop(df, path, batch):
        if path.endswith("_files"):
            raise InterruptedError
        write(df, path, batch)

    monkeypatch.setattr(P, "write_batch", stop)
    with pytest.raises(InterruptedError):
        P.upsert_current_orders(spark, again, table)
    assert P.read_current_orders(spark, table).first()["record_count"] == 1
    monkeypatch.setattr(P, "write_batch", write)
    P.upsert_current_orders(spark, again, table)
    assert P.read_current_orders(spark, table).first()["record_count"] == 2
