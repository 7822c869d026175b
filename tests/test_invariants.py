"""Invariants: spend adds up to GMV, results do not depend on partitioning, and landing
files one at a time equals one full load."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.functions.rules import RuleBook
from orderwell.plans import reports
from orderwell.plans.warehouse import Warehouse
from orderwell.session import workspace_root
from orderwell.sources import landing, tables
from tests.conftest import rows_of


def test_customer_spend_adds_up_to_gmv(spark, sf_mid):
    lines = jobs.silver_orders(spark, sf_mid)
    multi = lines.groupBy("order_id").agg(F.countDistinct("buyer_username").alias("b")).filter("b > 1").count()
    spend = jobs.dim_customer(spark, sf_mid).agg(F.sum("total_spent")).first()[0]
    gmv = reports.gmv_summary(lines).first().gmv
    if multi == 0:
        assert spend == gmv
    else:
        assert spend >= gmv


def _without_stamps(df):
    return df.select([c for c in df.columns if not c.endswith("loaded_at")])


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = tables.export_rows(spark, sf_small)
    rules = RuleBook.from_dataframe(tables.rule_terms(spark, sf_small))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("orderwell.rank.localLimit", "0")
            wh = Warehouse(raw.repartition(int(parts)), rules, as_of=None)
            results.append([rows_of(_without_stamps(wh.table(t)).collect())
                            for t in ("dim_customer", "daily_sales", "product_performance")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("orderwell.rank.localLimit")
    assert results[0] == results[1]


def test_file_by_file_equals_full_load(spark, sf_small):
    rows = tables.export_rows(spark, sf_small)
    base = f"{workspace_root(spark)}/test-files-{uuid.uuid4().hex}"
    landing.full_load(rows, f"{base}/full")
    names = sorted(r.source_file for r in rows.select("source_file").distinct().collect())
    for name in names:
        landing.incremental_load(rows, name, f"{base}/one-by-one")
    assert rows_of(spark.read.parquet(f"{base}/one-by-one").collect()) == \
        rows_of(spark.read.parquet(f"{base}/full").collect())
