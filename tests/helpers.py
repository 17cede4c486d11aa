"""Builders of small export records for tests."""

from concierge.schemas import ORDER_COLUMNS

CHECK_IN = "2024-01-01 23:59:00"
CHECK_OUT = "2024-01-02 00:01:00"


def record(order_seq, status="COMPLETE", price="3000", visitors="2", contents=None, source_file="v1/x_20240102.csv",
           **overrides):
    """One export record as text cells; unspecified cells hold plain values."""
    cells = {c: None for c in ORDER_COLUMNS}
    cells.update(
        order_seq=str(order_seq), hotel_seq="1", room_seq="101", customer_seq="7", order_price=price,
        status=status, contents=contents, reg_date="2024-01-01 10:00:00", check_date="2024-01-01 10:05:00",
        refuse_date="\\N", complete_date="2024-01-01 10:45:00", room_building_seq="1", room_floor_seq="2",
        room_name="101호", customer_name="Guest", visitor_cnt=visitors, visit_adult_cnt=visitors,
        visit_child_cnt="0", visit_baby_cnt="0", check_in=CHECK_IN, check_out=CHECK_OUT,
        check_out_expected=CHECK_OUT,
    )
    cells.update(overrides)
    cells["source_file"] = source_file
    return cells


def records_df(spark, rows):
    cols = [*ORDER_COLUMNS, "source_file"]
    schema = ", ".join(f"`{c}` string" for c in cols)
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
