"""Plan properties that keep the warehouse scalable: no
table over customers, products, orders or lines is funnelled into a single partition,
and no Python runs in the warehouse plans."""

from __future__ import annotations

import inspect

import pytest

from orderwell import jobs
from orderwell.operators.dedupe import latest_of_repeated, latest_wide_rows
from orderwell.plans import warehouse as warehouse_module
from orderwell.plans.warehouse import Warehouse
from orderwell.sources import tables
from orderwell.functions.rules import RuleBook

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def warehouse(spark, sf_small):
    return Warehouse(tables.export_rows(spark, sf_small), RuleBook.from_dataframe(tables.rule_terms(spark, sf_small)),
                     materialize_lines=True)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["silver_orders", "silver_customers", "silver_products", "dim_customer",
                                   "dim_product", "fact_orders", "daily_sales", "customer_summary",
                                   "product_performance"])
def test_no_single_partition_and_no_python(warehouse, table):
    plan = _plan(warehouse.table(table))
    assert "SinglePartition" not in plan, plan
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_fact_lines_are_not_dealt_out_by_a_handful_of_values(warehouse):
    plan = _plan(warehouse.fact_orders)
    assert "hashpartitioning(shipping_carrier" not in plan and "hashpartitioning(payment_method" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = jobs.null_key_rows(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(ma_don_hang)]" in plan
    assert "ReadSchema: struct<ma_don_hang:string,ten_san_pham:string,source_file:string" in plan


def test_first_row_per_key_is_limited_before_the_shuffle(spark, sf_small):
    wh = Warehouse(tables.export_rows(spark, sf_small), RuleBook.from_dataframe(tables.rule_terms(spark, sf_small)))
    plan = wh.silver_orders._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("mart", ["daily_sales", "customer_summary", "product_performance"])
def test_marts_do_not_sort_fact_lines_to_aggregate_them(spark, sf_small, mart):
    plan = _plan(getattr(jobs.warehouse(spark, sf_small), mart))
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan, plan


def test_fact_is_not_written_to_be_handed_on(spark, sf_small):
    read = jobs.fact_orders(spark, sf_small).inputFiles()
    assert any("/silver-orders-" in path for path in read)
    assert not any("/fact-orders-" in path for path in read)


def test_reports_write_what_marts_read_once(spark, sf_small, tmp_path, monkeypatch):
    written, materialize = [], warehouse_module.materialize
    monkeypatch.setattr(warehouse_module, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    monkeypatch.setattr(jobs, "warehouse", inspect.unwrap(jobs.warehouse))
    jobs.export_mart_reports(spark, sf_small, str(tmp_path / "reports"))
    assert written == ["mart-input"]


def test_whole_lines_are_not_sorted_as_they_are_read(spark, sf_small):
    plan = _plan(jobs.silver_orders(spark, sf_small))
    limited_before_the_shuffle = plan[plan.index("Partial"):]
    assert "ma_don_hang" in limited_before_the_shuffle and "ghi_chu" not in limited_before_the_shuffle


def test_lines_with_a_key_of_their_own_are_not_moved_to_be_written(spark):
    rows = [(f"o{k}", "p", 1, "a", k, "only") for k in range(50)] + [("o7", "p", 2, "a", 1, "newer"), ("o7", None, 2, "a", 2, "only")]
    df = spark.createDataFrame(rows, "order_id string, product_name string, loaded_at int, source_file string, "
                                     "source_row long, note string")
    got = latest_of_repeated(df, ["order_id", "product_name"], "n")
    assert got.columns == [*df.columns, "n"]
    assert sorted((r.order_id, r.note, r.n) for r in got.collect()) == sorted(
        [(f"o{k}", "newer" if k == 7 else "only", 1) for k in range(50)] + [("o7", "only", 1)])
    stays = got.filter("note = 'only'")._jdf.queryExecution().optimizedPlan().toString().split("Union")[1]
    assert stays.count("Window") == 2, stays


@pytest.mark.parametrize("latest", [latest_wide_rows, latest_of_repeated])
def test_latest_wide_rows_are_the_latest_rows(spark, latest):
    rows = [("o1", None, 1, "a", 5, "old"), ("o1", None, 2, "a", 7, "later row"), ("o1", None, 2, "a", 6, "new"),
            ("o1", "p", 2, "a", 1, "file a"), ("o1", "p", 2, "b", 9, "file b"), ("o1", "p", 2, "b", 9, "file b")]
    df = spark.createDataFrame(rows, "order_id string, product_name string, loaded_at int, source_file string, "
                                     "source_row long, note string")
    got = latest(df, ["order_id", "product_name"], "n")
    assert sorted((r.note, r.n) for r in got.collect()) == [("file b", 1), ("new", 1)]
    assert got.columns == [*df.columns, "n"]
