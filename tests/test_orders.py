"""Order jobs: text-typed filters, SQL view, ordering and deduplication."""

from __future__ import annotations

import pytest

from tessera.operators import relational as rel
from tessera.plans import orders
from tests.conftest import assert_same

COLS = "order_id string, customer_id string, employee_id string, order_date string, ship_country string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_text_number_filters(spark, tmp_path):
    # Made-up order rows for the test, with deliberately dirty employee numbers.
    rows = [("1", "A", "5", "1/1/19", "USA"), ("2", "B", " 5", "1/2/19", "USA"), ("3", "C", "5.0", "1/2/19", "usa"),
            ("4", "D", "4.5", "2/2/19", "USA "), ("5", "E", "n/a", "2/2/19", "USA"), ("6", None, "", "x", None),
            ("7", "F", None, "12/31/22", "USA")]
    df = _rows(spark, rows)
    below = sorted(r.order_id for r in rel.numeric_text_filter(df, "employee_id", "<", 5).collect())
    assert below == ["4"]
    got = rel.sql_over_view(spark, df, "o", orders.ORDER_REPORT_QUERY.replace("order_rows", "o"),
                            {"employee": 5.0, "country": "USA"})
    assert sorted(r.order_id for r in got.collect()) == ["1", "2"]


def test_total_order_with_heavy_copies(spark):
    rows = [("10", "A", "1", "d", "c")] * 50 + [("9", "B", "1", "d", "c"), ("x1", "C", None, None, None),
                                                 ("010", "Z", "1", "d", "c"), ("-3", "N", "1", "d", "c")]
    got = rel.total_order(_rows(spark, rows), "order_id").orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 55))
    assert [r.order_id for r in got[:3]] == ["-3", "9", "010"]
    assert {r.order_id for r in got[3:53]} == {"10"}
    assert got[-1].order_id == "x1"


def test_preview_is_top_n(spark):
    rows = [(str(i), "A", "1", "d", "c") for i in range(30, 0, -1)] + [("abc", "A", "1", "d", "c")]
    got = rel.preview(_rows(spark, rows), "order_id", 5).orderBy("position").collect()
    assert [(r.position, r.order_id) for r in got] == [(i, str(i)) for i in range(1, 6)]


@pytest.mark.parametrize("name", [
    "order_report", "select_order_ids", "order_id_plus_one", "orders_employee_below_5", "orders_preview",
    "orders_by_country_month", "orders_dedup", "customer_retention",
])
def test_matches_reference(spark, odd, name):
    assert_same(getattr(orders, name)(spark, odd), odd, getattr(orders, name.upper() + "_SQL"))


def test_orders_sorted_written_in_order(spark, odd, tmp_path):
    out = str(tmp_path / "s")
    got = orders.orders_sorted(spark, odd, output=out)
    assert_same(got, odd, orders.ORDERS_SORTED_SQL)
    positions = [r.position for r in spark.read.parquet(out).collect()]
    assert positions == sorted(positions)


def test_order_report_over_csv(spark, tmp_path):
    # A made-up orders CSV for the test.
    d = tmp_path / "csv"
    d.mkdir()
    (d / "orders.csv").write_text(
        "order_id,customer_id,employee_id,order_date,ship_country\n"
        "1,A,5,1/1/19,USA\n2,B, 5,1/2/19,USA\n3,C,5,1/2/19,USA \n4,D,,1/3/19,USA\n5,E,n/a,1/3/19,USA\n"
        "6,F,5.0,1/4/19,USA\n7,G,4.5,1/4/19,USA\n"
    )
    got = orders.order_report_csv(spark, str(d)).collect()
    assert sorted(r.order_id for r in got) == ["1", "2", "6"]
    assert {r.employee_id for r in got} == {"5", " 5", "5.0"}


def test_only_decimal_text_is_a_number(spark):
    from tessera.functions.numeric import to_double_or_null

    rows = spark.createDataFrame([(t,) for t in ["5d", "4f", "-inf", "0x1p1", " 4.5 ", "1e2", "", None]], "t string")
    assert [r[0] for r in rows.select(to_double_or_null("t")).collect()] == [None] * 4 + [4.5, 100.0, None, None]
