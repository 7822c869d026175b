"""Refresh pipelines: land exports, rebuild every warehouse table, optionally check.

Tables of one refresh are written to a folder of their own
(``<root>/runs/<run_id>/<table>``) and become visible together when the run's commit
marker (``<root>/_published/run_id=<run_id>``) is written last. A failure in any step
therefore leaves the previously published tables as they were. Each published table is
read back from its files for the next layer, so every layer is computed once.

Bronze is published as a view: it only renames and stamps the landing table, so it is
recorded as a definition over the landing files instead of a second copy of the largest
table.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.rules import RuleBook
from orderwell.plans import layers, quality
from orderwell.plans.warehouse import TABLES, Warehouse
from orderwell.sources import landing, tables

LANDING_TABLE = "raw_orders"
#: Ids of the load requests whose files the landing table has.
SERVED_TABLE = "served_requests"
MARKER_SCHEMA = "table_name string, path string, rows long, kind string, run_id string"


def new_run_id() -> str:
    """Sortable run id: UTC time then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class TableStore:
    """Published warehouse tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def marker_root(self) -> str:
        return f"{self.root}/_published"

    def run_path(self, run_id: str, table: str) -> str:
        return f"{self.root}/runs/{run_id}/{table}"

    def published(self) -> dict[str, tuple[list[str], int, str]]:
        """Latest committed run: table name -> (folders, rows, kind). Markers hold one small
        row per folder and run."""
        markers = tables.read_if_there(self.spark, self.marker_root, MARKER_SCHEMA, "json")
        latest = markers.agg(F.max("run_id")).first()[0]
        out: dict[str, tuple[list[str], int, str]] = {}
        for r in markers.filter(F.col("run_id").eqNullSafe(F.lit(latest))).collect():
            paths, rows, _ = out.get(r["table_name"], ([], 0, ""))
            out[r["table_name"]] = ([*paths, r["path"]], rows + r["rows"], r["kind"])
        return out

    def read(self, table: str) -> DataFrame:
        paths, _, kind = self.published()[table]
        data = self.read_folders(paths)
        return layers.bronze_orders(data) if kind == "view" else data

    def read_folders(self, paths: list[str]) -> DataFrame:
        """One table from all its folders; a column that some lack is NULL there."""
        return self.spark.read.option("mergeSchema", "true").parquet(*paths)

    def write(self, run_id: str, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Write one table of a run; returns the written copy and its row count, counted
        while writing."""
        path = self.run_path(run_id, table)
        rows = Observation(f"rows-{table}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path), int(rows.get["n"])

    def commit(self, run_id: str, entries: list[tuple[str, str, int, str]]) -> None:
        rows = [(t, p, int(n), k, run_id) for t, p, n, k in entries]
        (self.spark.createDataFrame(rows, MARKER_SCHEMA)
         .coalesce(1).write.mode("errorifexists").json(f"{self.marker_root}/run_id={run_id}"))


def _rebuild(store: TableStore, run_id: str, landed: list[tuple[str, int]], rules: RuleBook,
             as_of: dt.date | None, run_ts: dt.datetime | None) -> tuple[Warehouse, list]:
    """Build and write every table in order; later layers read the written files."""
    raw = store.read_folders([path for path, _ in landed])
    wh = Warehouse(raw, rules, as_of=as_of, run_ts=run_ts, written_lines=True)
    entries = [(name, path, rows, kind) for name, kind in ((LANDING_TABLE, "table"), ("bronze_orders", "view"))
               for path, rows in landed]
    for name in TABLES:
        if name == "bronze_orders":
            continue
        written, rows = store.write(run_id, name, wh.table(name))
        wh.use(name, written)
        entries.append((name, store.run_path(run_id, name), rows, "table"))
    return wh, entries


def full_refresh(spark: SparkSession, exports: DataFrame, rules: RuleBook, root: str,
                 as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                 requests: DataFrame | None = None) -> DataFrame:
    """Land all exports (replacing the landing table), rebuild bronze to marts and
    publish them together. Returns rows written per table; runs no checks. ``requests``
    are the load requests that the exports cover, so that no later run serves them again."""
    store = TableStore(spark, root)
    run_id = new_run_id()
    landing_path = f"{store.root}/landing/{run_id}"
    landing.full_load(exports, landing_path)
    rows = spark.read.parquet(landing_path).count()
    _, entries = _rebuild(store, run_id, [(landing_path, rows)], rules, as_of, run_ts)
    more = []
    if requests is not None:
        _, n = store.write(run_id, SERVED_TABLE, requests.select("request_id"))
        more = [(SERVED_TABLE, store.run_path(run_id, SERVED_TABLE), n, "table")]
    store.commit(run_id, entries + more)
    return spark.createDataFrame([(t, int(n)) for t, _, n, _ in entries], "table_name string, rows long")


def incremental_refresh(spark: SparkSession, requests: DataFrame, current: DataFrame,
                        legacy: DataFrame, rules: RuleBook, root: str,
                        as_of: dt.date | None = None, run_ts: dt.datetime | None = None,
                        only_request: int | None = None) -> DataFrame:
    """Append the requested export files to the landing table, rebuild every table over
    all landed rows, publish them, then run the declared checks on them. With
    ``only_request``, only that request's file is appended (matched against the whole
    request log).

    Each run appends into a folder of its own, which the landing table gains when the run
    is committed. A failed run therefore leaves the table as it was, and a retry appends
    once. Without ``only_request``, requests that a committed run has served are left out;
    one whose file never arrived is tried again. A missing file appends nothing.
    """
    store, run_id = TableStore(spark, root), new_run_id()
    published = store.published()
    folder = f"{store.root}/landing/{run_id}"
    before = store.read(SERVED_TABLE).distinct() if SERVED_TABLE in published else None
    report = landing.serve_requests(requests, current, legacy, folder, only_request, before)
    _, n_served = store.write(run_id, SERVED_TABLE, report.filter("rows_appended > 0").select("request_id"))
    landed = [(path, spark.read.parquet(path).count()) for path in published.get(LANDING_TABLE, ([],))[0]]
    landed.append((folder, spark.read.parquet(folder).count()))
    wh, entries = _rebuild(store, run_id, landed, rules, as_of, run_ts)
    entries += [(SERVED_TABLE, path, 0, "table") for path in published.get(SERVED_TABLE, ([],))[0]]
    store.commit(run_id, [*entries, (SERVED_TABLE, store.run_path(run_id, SERVED_TABLE), n_served, "table")])
    return quality.run_checks({name: wh.table(name) for name in TABLES})
