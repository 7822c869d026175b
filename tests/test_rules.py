"""Rule books: first match by priority, every match kind, defaults and band edges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from orderwell.functions.rules import RuleBook
from orderwell.plans.gold import customer_lifecycle, rfm_segment

BOOK = RuleBook.from_rows([
    ("cat", 2, "contains", "card", None, "Cards"),
    ("cat", 1, "contains", "thẻ", None, "Thẻ"),
    ("cat", 3, "like", "spy%family", None, "Spy"),
    ("st", 1, "exact", "Done", None, "true"),
    ("ot", 1, "exact_trimmed", "Pre", None, "Pre-Order"),
    ("band", 1, "at_least", None, Decimal("100.00"), "High"),
    ("band", 2, "above", None, Decimal("0.00"), "Low"),
    ("band", 3, "otherwise", None, None, "None"),
])


def test_label_kinds(spark):
    df = spark.createDataFrame(
        [("THẺ card",), ("Metal CARD",), ("Spy x Family set",), ("spyfamily",), ("other",), (None,)], "v string")
    got = [r.c for r in df.select(BOOK.label("cat", F.col("v"), "Other").alias("c")).collect()]
    assert got == ["Thẻ", "Cards", "Spy", "Spy", "Other", "Other"]


def test_exact_and_trimmed(spark):
    df = spark.createDataFrame([("Done",), (" Done",), (None,)], "v string")
    assert [r.f for r in df.select(BOOK.matches("st", F.col("v")).alias("f")).collect()] == [True, False, False]
    df = spark.createDataFrame([(" Pre ",), ("Pre\t",)], "v string")
    assert [r.f for r in df.select(BOOK.label("ot", F.col("v")).alias("f")).collect()] == ["Pre-Order", None]


def test_band_edges(spark):
    df = spark.createDataFrame([(Decimal("100.00"),), (Decimal("99.99"),), (Decimal("0.00"),), (None,)],
                               "v decimal(18,2)")
    assert [r.b for r in df.select(BOOK.label("band", F.col("v")).alias("b")).collect()] == [
        "High", "Low", "None", "None"]


def test_segments_and_lifecycle(spark):
    cases = [(5, 5, 5, "Champions"), (4, 3, 1, "Loyal Customers"), (4, 2, 5, "Recent Customers"),
             (3, 3, 3, "Potential Loyalists"), (2, 4, 1, "At Risk"), (1, 2, 5, "Hibernating"),
             (2, 1, 1, "Lost"), (3, 2, 5, "Other")]
    df = spark.createDataFrame([c[:3] for c in cases], "r int, f int, m int")
    assert [r.s for r in df.select(rfm_segment("r", "f", "m").alias("s")).collect()] == [c[3] for c in cases]
    df = spark.createDataFrame([(n,) for n in [0, 1, 2, 3, 4, 10, 11]], "n long")
    assert [r.l for r in df.select(customer_lifecycle("n").alias("l")).collect()] == [
        "Prospect", "New", "Returning", "Returning", "Regular", "Regular", "VIP"]


def test_not_null_and_unique_checks(spark):
    from orderwell.plans import quality
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "b"), (None, "c"), (None, "d")], "id int, name string")
    assert quality.check_not_null(df, "id").count() == 2
    assert [(r.unique_field, r.n_records) for r in quality.check_unique(df, "id").collect()] == [(2, 2)]
    report = {(r.check_name, r.column_name): r.failures for r in quality.run_checks(
        {"t": df}, [("t", "not_null", "id"), ("t", "unique", "id"), ("t", "unique", "name")]).collect()}
    assert report == {("not_null", "id"): 2, ("unique", "id"): 1, ("unique", "name"): 0}


def test_freshness_bands(spark):
    import datetime as dt
    from orderwell.plans import quality
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0),), (dt.datetime(2024, 1, 2, 0, 0),)], "loaded_at timestamp")
    status = [quality.check_freshness(df, dt.datetime(2024, 1, 2) + dt.timedelta(hours=h)).first()
              for h in (24, 30, 48, 49)]
    assert [s.status for s in status] == ["pass", "warn", "warn", "error"]
    assert status[1].age_hours == 30.0
