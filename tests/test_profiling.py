"""Profiling reports against brute-force pandas computations on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from orderwell.functions.text import collapse_whitespace
from orderwell.plans import profiling
from orderwell.sources import tables


@pytest.fixture(scope="module")
def rows(spark, odd_dir):
    return tables.export_rows(spark, odd_dir)


@pytest.fixture(scope="module")
def frame(rows):
    return rows.toPandas()


def _numeric_columns(frame: pd.DataFrame) -> list[str]:
    out = []
    for c in frame.columns:
        if frame[c].dtype != object:
            continue
        s = frame[c].dropna()
        if len(s) and s.str.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?").all():
            out.append(c)
    return out


def test_describe_columns(rows, frame):
    got = {r.column_name: r for r in profiling.describe_columns(rows).collect()}
    numeric = _numeric_columns(frame)
    assert {c for c, r in got.items() if r.kind == "numeric"} == set(numeric)
    for c in numeric:
        v = frame[c].dropna().astype(float).to_numpy()
        r = got[c]
        assert r["count"] == len(v)
        assert math.isclose(r["mean"], v.mean(), rel_tol=1e-9)
        for p, field in [(25, "p25"), (50, "p50"), (75, "p75")]:
            assert math.isclose(r[field], float(np.percentile(v, p)), rel_tol=1e-9, abs_tol=1e-9)
        if len(v) >= 2:
            assert math.isclose(r["std"], v.std(ddof=1), rel_tol=1e-6)
    text = [c for c in got if got[c].kind == "text" and frame[c].notna().any()]
    for c in text[:10]:
        s = frame[c].dropna()
        counts = s.value_counts()
        top = min(counts[counts == counts.max()].index, key=lambda x: x.encode("utf-8"))
        assert (got[c]["distinct"], got[c]["top"], got[c]["freq"]) == (s.nunique(), top, counts.max())


def test_iqr_outliers(rows, frame):
    got = {r.column_name: r for r in profiling.iqr_outliers(rows).collect()}
    assert set(got) == set(_numeric_columns(frame))
    for c, r in got.items():
        v = frame[c].dropna().astype(float).to_numpy()
        q1, q3 = np.percentile(v, 25), np.percentile(v, 75)
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert math.isclose(r.lower_limit, lo, abs_tol=1e-6) and math.isclose(r.upper_limit, hi, abs_tol=1e-6)
        assert (r.low_count, r.high_count) == (int((v < lo).sum()), int((v > hi).sum()))


def test_approx_quartiles_rank_error(rows, frame):
    got = {r.column_name: r for r in profiling.approx_column_quartiles(rows).collect()}
    assert set(got) == set(_numeric_columns(frame))
    for c, r in got.items():
        v = np.sort(frame[c].dropna().astype(float).to_numpy())
        n = len(v)
        assert r["count"] == n
        for p, field in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            lo = np.searchsorted(v, r[field], "left")
            hi = np.searchsorted(v, r[field], "right")
            assert lo < hi, "returned value is a value of the column"
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_missing_and_overview(rows, frame):
    missing = {r.column_name: r for r in profiling.missing_report(rows).collect()}
    for c in frame.columns:
        assert missing[c].missing_count == int(frame[c].isna().sum())
    overview = profiling.table_overview(rows).collect()
    assert [r.column_name for r in overview] == list(frame.columns)
    assert all(r.row_count == len(frame) and r.column_count == len(frame.columns) for r in overview)


def test_duplicates(rows, frame):
    content = [c for c in frame.columns if c not in ("loaded_at", "source_row")]
    want = len(frame) - len(frame[content].drop_duplicates())
    assert profiling.duplicate_count(rows).first().duplicate_rows == want


def test_duplicates_are_found_without_moving_text(spark, capsys):
    # "1:b" could be taken for a value after its length.
    rows = [("a", None, 1), ("a", None, 1), ("a", "-", 1), ("a1:b", None, 1), ("a", "1:b", 1), ("a", None, 2),
            (None, "a", 1), ("", "a", 1)]
    got = profiling.duplicate_count(spark.createDataFrame(rows, "x string, y string, n int"), ["x", "y", "n"])
    assert got.first().duplicate_rows == 1
    got.explain()
    assert "hashpartitioning(x#" not in capsys.readouterr().out


def test_coerce_dates_never_fail(spark):
    # Made-up timestamps, including malformed and blank text.
    df = spark.createDataFrame(
        [("f", None, 1, "2022-01-02 03:04", "1/2/2022 3:04", "garbage", "", None, "2022-01-02 03:04:05")],
        "source_file string, loaded_at timestamp, source_row long, order_date string, "
        "expected_delivery_date string, ship_date string, actual_delivery_date string, "
        "order_completed_date string, payment_date string")
    r = profiling.coerce_date_columns(df).first()
    assert str(r.order_date) == "2022-01-02 03:04:00" and str(r.expected_delivery_date) == "2022-01-02 03:04:00"
    assert r.ship_date is None and r.actual_delivery_date is None and r.order_completed_date is None
    assert str(r.payment_date) == "2022-01-02 03:04:05"


def test_prepare_dataset(spark):
    # Made-up rows: a duplicate, whitespace runs, a missing number, text and date.
    df = spark.createDataFrame(
        [("a  b", "1", "2022-01-02 03:04", "f", 1), ("a  b", "1", "2022-01-02 03:04", "f", 1),
         (" a b ", None, None, "f", 2), (None, "4", "bad", "f", 3), ("c", "10", "1/3/2022 5:06", "f", 4)],
        "note string, qty string, order_date string, source_file string, source_row long")
    from orderwell.plans.profiling import prepare_dataset
    rows = sorted(prepare_dataset(df.drop("source_row")).collect(), key=lambda r: (r.note, r.qty))
    assert len(rows) == 4
    assert [r.note for r in rows] == ["UNKNOWN", "a b", "a b", "c"]
    assert sorted(r.qty for r in rows) == [1.0, 4.0, 4.0, 10.0]
    assert min(r.order_date for r in rows).isoformat() == "2022-01-02T03:04:00"


def test_data_quality_report_sections(spark, odd_dir, rows, frame):
    from orderwell import jobs

    report = jobs.data_quality_report(spark, odd_dir).collect()
    by = {}
    for r in report:
        by.setdefault(r["section"], {})[(r["name"], r["metric"])] = r["value"]
    assert set(by) == {"shape", "key_columns", "gmv", "top_values"}
    assert by["shape"] == {("table", "rows"): str(len(frame)), ("table", "columns"): str(len(frame.columns))}
    profile = profiling.key_column_profile(rows).collect()
    assert by["key_columns"] == {(p["column_name"], m): str(p[m])
                                 for p in profile for m in p.asDict() if m != "column_name"}
    (gmv,) = jobs.gmv_summary(spark, odd_dir).collect()
    assert by["gmv"] == {("orders", m): (None if gmv[m] is None else str(gmv[m])) for m in gmv.asDict()}
    top = profiling.top_values(rows).collect()
    assert by["top_values"] == {
        (f"{t['column_name']}:{t['rank']}", m): v
        for t in top
        for m, v in (("value_text", "<NULL>" if t["value"] is None else t["value"]), ("count", str(t["count"])))}


def test_whitespace_is_collapsed_in_plain_and_other_text(spark):
    texts = {"a b": "a b", " a  b ": "a b", "a\tb": "a b", "\na\r\n b\v\f": "a b", "é b": "é b", "é \u00a0\u3000b": "é b",
             "\u2003": "", "": "", "  ": "", "a\x1fb": "a\x1fb", None: None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", collapse_whitespace("t").alias("clean")).collect()
    assert {r.t: r.clean for r in got} == texts


def test_prepared_text_is_cleaned_once(spark, monkeypatch):
    """What every later pass reads is clean already."""
    written = []

    def materialize(df, label):
        written.append(write(df, label))
        return written[-1]

    write = profiling.materialize
    monkeypatch.setattr(profiling, "materialize", materialize)
    df = spark.createDataFrame([("a  b", " 7", None), ("a  b", " 7", None), (None, "8 ", None)], "k string, n string, e string")
    got = {tuple(r) for r in profiling.prepare_dataset(df).collect()}
    assert got == {("a b", 7.0, "UNKNOWN"), ("UNKNOWN", 8.0, "UNKNOWN")}
    assert {tuple(r) for r in written[0].collect()} == {("a b", "7", None), (None, "8", None)}
