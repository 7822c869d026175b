"""Landing: full loads keep rows exactly, requests are served in order, legacy headers
are conformed, and refreshes publish consistent tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.plans import pipelines
from orderwell.plans.warehouse import TABLES
from orderwell.session import workspace_root
from orderwell.sources import headers, landing, tables
from tests.conftest import rows_of


def _fresh(spark, label):
    return f"{workspace_root(spark)}/test-{label}-{uuid.uuid4().hex}"


def _bag(df):
    return rows_of(df.collect())


def test_full_load_keeps_rows_exactly(spark, odd_dir):
    rows = tables.export_rows(spark, odd_dir)
    path = _fresh(spark, "landing")
    report = landing.full_load(rows, path)
    assert report.agg(F.sum("rows")).first()[0] == rows.count()
    assert _bag(spark.read.parquet(path)) == _bag(rows)
    landing.full_load(rows.limit(5), path)
    assert spark.read.parquet(path).count() == 5


def test_legacy_header_mapping(spark, sf_small):
    report = {r.source_header: r for r in jobs.conform_legacy_headers(spark, sf_small).collect()}
    assert (report["ngay_dat_hang_gio"].column_name, report["ngay_dat_hang_gio"].rule) == ("order_date", 2)
    assert report["tong_gia_tri_don_hang"].column_name == "order_total_vnd"
    assert report["nguoi_mua_username"].column_name == "buyer_username"
    assert (report["hinh_thuc_thanh_toan"].matched, report["hinh_thuc_thanh_toan"].rule) == (False, 3)
    assert report["ma_buu_chinh"].matched is False
    assert (report["ma_don_hang"].column_name, report["ma_don_hang"].rule) == ("order_id", 1)


def test_header_rules_on_drifted_names():
    # Made-up headers: decomposed accents, spaces and slashes.
    import unicodedata
    decomposed = unicodedata.normalize("NFD", "ngay_dat_hang")
    matches = headers.conform_headers([decomposed, "Mã/Bưu chính", "so_luong_x"])
    assert [(m.column_name, m.rule) for m in matches] == [("order_date", 1), ("mã_bưu_chính", 3), ("quantity", 2)]
    with pytest.raises(ValueError):
        headers.conform_headers(["so_luong", "so_luong_x"])


def test_requests_served_in_order(spark):
    t = dt.datetime(2024, 1, 1)
    requests = spark.createDataFrame(
        [(1, "a.xlsx", t, "current"), (2, "a.xlsx", t + dt.timedelta(hours=1), "current"),
         (3, "missing.xlsx", t, "current"), (4, "a.xlsx", t + dt.timedelta(days=9), "current")],
        "request_id long, file_name string, requested_at timestamp, layout string")
    export_cols = ", ".join(f"{h} string" for h in landing.EXPORT_HEADERS)
    schema = f"{export_cols}, source_file string, loaded_at timestamp, source_row long"
    blank = [None] * len(landing.EXPORT_HEADERS)
    # File a.xlsx landed twice (two rows, then one row), after each of the first two requests.
    current = spark.createDataFrame(
        [(*blank, "a.xlsx", t + dt.timedelta(minutes=5), 1), (*blank, "a.xlsx", t + dt.timedelta(minutes=5), 2),
         (*blank, "a.xlsx", t + dt.timedelta(hours=2), 1)], schema)
    legacy = spark.createDataFrame([], schema)
    path = _fresh(spark, "requests")
    out = {r.request_id: r.rows_appended for r in landing.serve_requests(requests, current, legacy, path).collect()}
    assert out == {1: 2, 2: 1, 3: 0, 4: 0}
    assert spark.read.parquet(path).count() == 3


def test_incremental_requests_land_all_served_rows(spark, sf_small):
    path = _fresh(spark, "all-requests")
    report = jobs.incremental_load_requests(spark, sf_small, landing_path=path)
    landed = spark.read.parquet(path)
    assert report.agg(F.sum("rows_appended")).first()[0] == landed.count()
    requests = tables.export_files(spark, sf_small).count()
    assert report.count() == requests


def test_full_refresh_publishes_every_table(spark, sf_small):
    root = _fresh(spark, "refresh")
    out = {r.table_name: r.rows for r in jobs.full_refresh(spark, sf_small, root=root).collect()}
    assert list(out) == ["raw_orders", *TABLES]
    assert out["raw_orders"] == tables.export_rows(spark, sf_small).count()
    store = pipelines.TableStore(spark, root)
    assert store.read("fact_orders").count() == out["silver_orders"] == out["fact_orders"]
    checks = pipelines.quality.run_checks({t: store.read(t) for t in TABLES}).collect()
    assert len(checks) == 30


def test_incremental_refresh_equals_full_refresh(spark, sf_small):
    inc_root, full_root = _fresh(spark, "inc"), _fresh(spark, "full")
    checks = jobs.incremental_refresh(spark, sf_small, root=inc_root, as_of=dt.date(2025, 1, 1)).collect()
    assert len(checks) == 30
    inc = pipelines.TableStore(spark, inc_root)
    landed = inc.read("raw_orders")
    pipelines.full_refresh(spark, landed, jobs.load_rules(spark, sf_small), full_root, as_of=dt.date(2025, 1, 1))
    full = pipelines.TableStore(spark, full_root)
    for table in ["silver_orders", "dim_customer", "fact_orders", "daily_sales", "product_performance"]:
        keep = [c for c in inc.read(table).columns if not c.endswith("loaded_at")]
        assert _bag(inc.read(table).select(keep)) == _bag(full.read(table).select(keep)), table


def test_single_file_load_and_union(spark, sf_small):
    rows = tables.export_rows(spark, sf_small)
    name = rows.select("source_file").first()[0]
    path = _fresh(spark, "one-file")
    n = landing.incremental_load(rows, name, path)
    assert n == rows.filter(F.col("source_file") == name).count()
    assert landing.incremental_load(rows, "no such file.xlsx", path) == 0
    assert landing.incremental_load(rows, name, path) == n
    assert spark.read.parquet(path).count() == 2 * n
    a = spark.createDataFrame([("1", "x")], "a string, b string")
    b = spark.createDataFrame([("2",)], "a string")
    assert sorted(tuple(r) for r in landing.union_exports([a, b]).collect()) == [("1", "x"), ("2", None)]


def test_preview_and_sorted_report(spark, sf_small):
    from orderwell.plans import reports
    rows = tables.export_rows(spark, sf_small)
    first = reports.preview(rows, 3).collect()
    want = sorted(rows.select("source_file", "source_row").collect())[:3]
    assert [(r.source_file, r.source_row) for r in first] == [tuple(w) for w in want]
    df = spark.createDataFrame([(1,), (None,), (3,)], "v int")
    assert [r.v for r in reports.sorted_report(df, "v").collect()] == [None, 3, 1]


def test_request_by_request_equals_catch_up(spark, sf_small):
    requests = [r.request_id for r in tables.export_files(spark, sf_small)
                .orderBy("requested_at", "request_id").limit(3).collect()]
    step_root, once_root = _fresh(spark, "steps"), _fresh(spark, "once")
    for rid in requests:
        jobs.incremental_refresh(spark, sf_small, root=step_root, request_id=rid, as_of=dt.date(2025, 1, 1))
    jobs.incremental_refresh(spark, sf_small, root=once_root, request_id=requests[-1], as_of=dt.date(2025, 1, 1))
    steps, once = pipelines.TableStore(spark, step_root), pipelines.TableStore(spark, once_root)
    assert _bag(steps.read("raw_orders")) == _bag(once.read("raw_orders"))
    keep = [c for c in steps.read("daily_sales").columns if not c.endswith("loaded_at")]
    assert _bag(steps.read("daily_sales").select(keep)) == _bag(once.read("daily_sales").select(keep))


def test_refresh_serves_each_request_once_and_survives_a_failed_build(spark, sf_small, monkeypatch):
    root, day = _fresh(spark, "again"), dt.date(2025, 1, 1)
    jobs.incremental_refresh(spark, sf_small, root=root, as_of=day)
    store = pipelines.TableStore(spark, root)
    landed = store.read("raw_orders").count()
    jobs.incremental_refresh(spark, sf_small, root=root, as_of=day)
    assert store.read("raw_orders").count() == landed
    request = (jobs.incremental_load_requests(spark, sf_small).filter("rows_appended > 0").first())
    with monkeypatch.context() as broken:
        broken.setattr(pipelines, "_rebuild", lambda *a: 1 / 0)
        for _ in range(2):
            with pytest.raises(ZeroDivisionError):
                jobs.incremental_refresh(spark, sf_small, root=root, request_id=request.request_id, as_of=day)
    assert store.read("raw_orders").count() == landed
    jobs.incremental_refresh(spark, sf_small, root=root, request_id=request.request_id, as_of=day)
    assert store.read("raw_orders").count() == landed + request.rows_appended


def test_legacy_columns_without_a_match_are_landed(spark, sf_small):
    path = _fresh(spark, "legacy")
    jobs.incremental_load_requests(spark, sf_small, landing_path=path)
    landed, legacy = spark.read.parquet(path), tables.legacy_export_rows(spark, sf_small)
    for column in ("hinh_thuc_thanh_toan", "ma_buu_chinh"):
        values = {r[0] for r in landed.select(column).distinct().collect()} - {None}
        assert values and values <= {r[0] for r in legacy.select(column).distinct().collect()}
