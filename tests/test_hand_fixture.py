"""A hand-worked order set through every layer.

The rows are made up for this test. File ``a`` is landed before ``b``; the run date is
2022-12-31. Unlisted export columns are NULL.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderwell.functions.rules import RuleBook
from orderwell.plans import quality, reports
from orderwell.plans.warehouse import TABLES, Warehouse
from orderwell.schema import EXPORT_HEADERS
from orderwell.sources import tables

AS_OF = dt.date(2022, 12, 31)
LOAD_A = dt.datetime(2022, 12, 1, 8, 0)
LOAD_B = dt.datetime(2022, 12, 2, 8, 0)

# (file, row, order_id, order_date, status, buyer, phone, province, product, variant,
#  list price, quantity, line total, order total, return status)
ROWS = [
    ("a", 1, "101", "2022-10-10 09:00", "Hoàn thành", " an ", "0901", "Hà Nội", "Metal card X", "v1",
     "90000", "1", "90000", "250000", None),
    ("a", 2, "101", "2022-10-10 09:00", "Hoàn thành", "an", "0901", "Hà Nội", "Poster Y", None,
     "80000", "2", "160000", "250000", None),
    ("a", 3, "102", "11/11/2022 8:30", "Hoàn thành", "an", "0901", "Hà Nội", "Metal card X", "v2",
     "120000", "1", "120000", "120000", None),
    ("a", 4, "103", "9/2/2022 23:00", "Đã hủy", " ", "0902", " Cần Thơ", "Poster Y", None,
     "80000", None, "80000", "80000", None),
    ("a", 5, "104", "2022-10-10 20:00", "Hoàn thành", None, None, "TP.HCM", "Sticker Z", "red",
     "500000", "1", "500000", "1000000", None),
    ("a", 6, "104", "2022-10-10 20:00", "Hoàn thành", None, None, "TP.HCM", "Sticker Z", "blue",
     "500000", "1", "500000", "1000000", None),
    ("a", 7, None, "2022-01-01 00:00", None, "binh", None, "Đà Nẵng", "Figure W", None,
     "0", "1", "0", "0", None),
    ("b", 1, "102", "11/11/2022 8:30", "Hoàn thành", "an", "0901", "Hà Nội", "Metal card X", "v2",
     "120000", "1", "120000", "120000", "Đã Chấp Thuận"),
]
FIELDS = ["ma_don_hang", "ngay_dat_hang", "trang_thai_don_hang", "nguoi_mua", "so_dien_thoai",
          "tinh_thanh_pho", "ten_san_pham", "ten_phan_loai_hang", "gia_goc", "so_luong",
          "tong_gia_ban_san_pham", "tong_gia_tri_don_hang_vnd", "trang_thai_tra_hang_hoan_tien"]


def build(spark, sf_small, rows):
    records = []
    for file, row, *values in rows:
        rec = dict.fromkeys(EXPORT_HEADERS)
        rec.update(zip(FIELDS, values))
        records.append([rec[h] for h in EXPORT_HEADERS] + [file, LOAD_A if file == "a" else LOAD_B, row])
    schema = ", ".join(f"{h} string" for h in EXPORT_HEADERS) + ", source_file string, loaded_at timestamp, source_row long"
    raw = spark.createDataFrame(records, schema)
    rules = RuleBook.from_dataframe(tables.rule_terms(spark, sf_small))
    return Warehouse(raw, rules, as_of=AS_OF)


@pytest.fixture(scope="module")
def warehouse(spark, sf_small):
    return build(spark, sf_small, ROWS)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_silver_orders(warehouse):
    lines = warehouse.silver_orders.collect()
    assert len(lines) == 5
    keys = {(r.order_id, r.product_name, r.source_file, r.source_row) for r in lines}
    assert keys == {("101", "Metal card X", "a", 1), ("101", "Poster Y", "a", 2), ("103", "Poster Y", "a", 4),
                    ("104", "Sticker Z", "a", 5), ("102", "Metal card X", "b", 1)}
    late = [r for r in lines if r.order_id == "102"][0]
    assert late.return_status_clean == "Return Approved"
    assert late.order_date == dt.datetime(2022, 11, 11, 8, 30)
    assert [r for r in lines if r.order_id == "103"][0].quantity == 1


def test_silver_customers(warehouse):
    rows = sorted(warehouse.silver_customers.collect(), key=lambda r: r.customer_id)
    assert [(r.customer_id, r.buyer_username, r.region, r.is_guest_customer) for r in rows] == [
        (1, "an", "North", False), (2, "binh", "Central", False),
        (3, "guest_104", "South", True), (4, "phone_0902", "Other", True)]


def test_silver_products(warehouse):
    rows = sorted(warehouse.silver_products.collect(), key=lambda r: r.product_id)
    assert [r.product_name for r in rows] == ["Figure W", "Metal card X", "Poster Y", "Sticker Z"]
    metal = rows[1]
    assert metal.variant_name == "v1" and metal.original_price == Decimal("90000.00")
    assert metal.main_category == "Metal Cards"


def test_silver_dates(warehouse):
    rows = by(warehouse.silver_dates, "date_key")
    assert sorted(rows) == [20220101, 20220902, 20221010, 20221111]
    jan1 = rows[20220101]
    assert (jan1.week_of_year, jan1.day_of_week, jan1.is_vn_holiday, jan1.is_double_day_sale) == (52, 6, True, True)
    assert jan1.sale_event_name == "1.1 New Year Sale" and jan1.month_name == "January  "
    assert rows[20220902].is_vn_holiday
    assert rows[20221010].sale_event_name == "10.10 Sale"


def test_dim_customer(warehouse):
    rows = by(warehouse.dim_customer, "buyer_username")
    an, binh = rows["an"], rows["binh"]
    assert (an.total_orders, an.total_spent, an.days_since_last_order) == (2, Decimal("370000.00"), 50)
    assert (an.customer_lifecycle, an.customer_value_tier) == ("Returning", "Bronze")
    assert (binh.total_orders, binh.days_since_last_order, binh.customer_lifecycle) == (0, 999, "Prospect")
    assert binh.last_order_date is None and binh.avg_order_value == 0.0


def test_dim_product(warehouse):
    rows = by(warehouse.dim_product, "product_name")
    assert {k: r.total_revenue for k, r in rows.items()} == {
        "Figure W": Decimal("0.00"), "Metal card X": Decimal("210000.00"),
        "Poster Y": Decimal("240000.00"), "Sticker Z": Decimal("500000.00")}
    assert rows["Figure W"].product_tier == "No Sales"
    assert rows["Sticker Z"].product_tier == "Moderate"


def test_fact_and_sequence(warehouse):
    fact = warehouse.fact_orders.collect()
    assert len(fact) == 5
    assert {r.order_id: r.new_vs_repeat for r in fact} == {"101": "New", "102": "Repeat", "103": "New", "104": "New"}
    assert all(r.shipping_id is None and r.payment_method_id is None for r in fact)


def test_daily_sales(warehouse):
    rows = by(warehouse.daily_sales, "order_date")
    assert len(rows) == 3
    oct10 = rows[dt.date(2022, 10, 10)]
    assert (oct10.total_orders, oct10.total_quantity, oct10.premium_orders) == (2, 4, 1)
    assert oct10.gross_revenue == Decimal("1500000.00")


def test_customer_summary(warehouse):
    rows = by(warehouse.customer_summary, "buyer_username")
    assert "binh" not in rows
    an = rows["an"]
    assert (an.total_spent, an.customer_value_tier, an.return_rate_pct) == (
        Decimal("620000.00"), "Silver", Decimal("50.00"))


def test_gmv_summary(warehouse):
    row = reports.gmv_summary(warehouse.silver_orders).first()
    assert (row.gmv, row.orders, row.aov, row.lines) == (Decimal("1450000.00"), 4, 362500.0, 5)


def test_checks(warehouse):
    report = quality.run_checks({name: warehouse.table(name) for name in TABLES}).collect()
    assert len(report) == 30
    failing = [(r.table_name, r.check_name, r.column_name, r.failures) for r in report if r.failures]
    assert failing == [("bronze_orders", "not_null", "order_id", 1)]
    assert all(r.should_warn == r.should_error == bool(r.failures) for r in report)


def test_customer_without_identity_is_kept(spark, sf_small):
    nobody = ("a", 8, None, "2022-01-02 00:00", *[None] * 11)
    wh = build(spark, sf_small, [*ROWS, nobody])
    rows = by(wh.dim_customer, "buyer_username")
    assert set(rows) == {"an", "binh", "guest_104", "phone_0902", None}
    assert (rows[None].total_orders, rows[None].days_since_last_order) == (0, 999)
    assert sum(r.customers for r in reports.segment_summary(wh.dim_customer).collect()) == 5
    report = quality.run_checks({"dim_customer": wh.dim_customer}, [("dim_customer", "not_null", "buyer_username")])
    assert report.first().failures == 1
