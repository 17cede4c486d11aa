"""The order history table as files arrive in different orders."""

from concierge.plans.order_history import read_order_history, update_order_history
from tests.helpers import record, records_df

# Made-up exports: one order in five weeks, WAIT, COMPLETE, COMPLETE, WAIT, WAIT.
WEEKS = {"20240102": "WAIT", "20240109": "COMPLETE", "20240116": "COMPLETE", "20240123": "WAIT", "20240130": "WAIT"}


def history(spark, table, *loads):
    for days in loads:
        rows = [record(1, status=WEEKS[d], source_file=f"v1/x_{d}.csv") for d in days]
        update_order_history(spark, records_df(spark, rows), str(table))
    rows = read_order_history(spark, str(table)).orderBy("valid_from").collect()
    return [(f"{r.valid_from:%Y%m%d}", r.valid_to and f"{r.valid_to:%Y%m%d}", r.status) for r in rows]


def test_late_and_repeated_files_give_the_same_history(spark, tmp_path):
    want = [("20240102", "20240109", "WAIT"), ("20240109", "20240123", "COMPLETE"), ("20240123", None, "WAIT")]
    days = list(WEEKS)
    assert history(spark, tmp_path / "once", days) == want
    # First the waiting weeks look like one version; the late ones split it.
    assert history(spark, tmp_path / "late", [days[0], days[3], days[4]]) == [("20240102", None, "WAIT")]
    assert history(spark, tmp_path / "late", [days[2]], [days[2], days[0]], [days[1]]) == want
