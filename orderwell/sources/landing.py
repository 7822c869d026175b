"""The raw landing table: full replacement, appends per load request, and the matching
of requests to landed files.

The landing table is a Parquet folder of export rows (61 text headers plus
``source_file``, ``loaded_at``, ``source_row``), kept exactly as exported.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize
from orderwell.schema import EXPORT_HEADERS, LOAD_COLUMNS
from orderwell.sources.headers import conform_to_export_layout

LANDING_COLUMNS = [*EXPORT_HEADERS, *LOAD_COLUMNS]


def rows_per_load(rows: DataFrame) -> DataFrame:
    """Rows per ``(source_file, loaded_at)``, repeats counted."""
    return rows.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def align_to_landing(rows: DataFrame, keep_extra: bool = False) -> DataFrame:
    """Order and type the columns as the landing table; absent headers become NULL. A
    column outside the layout is an error, or with ``keep_extra`` follows the others."""
    extra = [c for c in rows.columns if c not in LANDING_COLUMNS]
    if extra and not keep_extra:
        raise ValueError(f"columns not in the export layout: {extra}")
    return rows.select(*[F.col(f"`{c}`") if c in rows.columns else F.lit(None).cast("string").alias(c)
                         for c in LANDING_COLUMNS], *[F.col(f"`{c}`") for c in extra])


def full_load(rows: DataFrame, landing_path: str) -> DataFrame:
    """Replace the landing table with ``rows`` as given (no trimming, casting or
    de-duplication; columns that older layouts left in a landing table are kept) and
    report the rows landed per file load, read back from the table."""
    align_to_landing(rows, keep_extra=True).write.mode("overwrite").parquet(landing_path)
    return rows_per_load(rows.sparkSession.read.parquet(landing_path))


def append_load(rows: DataFrame, landing_path: str) -> None:
    """Append rows to the landing table. Appending is not idempotent: the same file
    appended twice is landed twice."""
    align_to_landing(rows).write.mode("append").parquet(landing_path)


_MATCH_SCHEMA = "request_id long, file_name string, layout string, loaded_at timestamp"


def _match_one_file(pdf: pd.DataFrame) -> pd.DataFrame:
    """Within one file name: serve requests in time order, each taking the earliest load
    not before the request and not taken by an earlier request."""
    requests = pdf[pdf["kind"] == "request"].sort_values(["at", "request_id"])
    loads = sorted(pdf.loc[pdf["kind"] == "load", "at"].tolist())
    used = [False] * len(loads)
    out = []
    for _, r in requests.iterrows():
        chosen = None
        for i, at in enumerate(loads):
            if not used[i] and at >= r["at"]:
                used[i] = True
                chosen = at
                break
        out.append((int(r["request_id"]), r["file_name"], r["layout"], chosen))
    return pd.DataFrame(out, columns=["request_id", "file_name", "layout", "loaded_at"])


def match_requests(requests: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Map each load request to the load that served it (``loaded_at`` NULL when the file
    never arrived). Work is grouped by file name, so each group holds only the requests
    and loads of one file."""
    loads = (current.select(F.lit("current").alias("layout"), "source_file", "loaded_at").distinct()
             .unionByName(legacy.select(F.lit("legacy").alias("layout"), "source_file", "loaded_at").distinct()))
    events = (requests.select(F.lit("request").alias("kind"), "request_id", "file_name", "layout",
                              F.col("requested_at").alias("at"))
              .unionByName(loads.select(F.lit("load").alias("kind"), F.lit(None).cast("long").alias("request_id"),
                                        F.col("source_file").alias("file_name"), "layout",
                                        F.col("loaded_at").alias("at"))))
    return events.groupBy("file_name", "layout").applyInPandas(_match_one_file, _MATCH_SCHEMA)


def served_rows(matches: DataFrame, current: DataFrame, legacy: DataFrame) -> DataFrame:
    """The export rows landed by the matched requests, legacy rows conformed to the
    current layout. A load served twice would be counted twice; the matching never
    serves a load twice."""
    served = matches.filter(F.col("loaded_at").isNotNull()).select(
        F.col("file_name").alias("source_file"), "loaded_at", "layout")
    cur = current.join(served.filter(F.col("layout") == "current").drop("layout"),
                       ["source_file", "loaded_at"], "left_semi")
    leg = legacy.join(served.filter(F.col("layout") == "legacy").drop("layout"),
                      ["source_file", "loaded_at"], "left_semi")
    return align_to_landing(cur).unionByName(conform_to_export_layout(leg), allowMissingColumns=True)


def serve_requests(requests: DataFrame, current: DataFrame, legacy: DataFrame,
                   landing_path: str, only_request: int | None = None,
                   served: DataFrame | None = None) -> DataFrame:
    """Serve load requests in order, appending each served file's rows to the landing
    table (one append for the whole batch: the table is a bag of rows, so appending the
    served loads together gives the same table as appending them one by one). Returns
    one row per request with the rows it appended (0 when the file never arrived).

    With ``only_request``, requests are still matched in order over the whole log (so a
    load taken by an earlier request is not taken again), but only that request's file
    is appended and reported. Requests whose ids are in ``served`` (``request_id``) are
    matched but not appended again.
    """
    matches = match_requests(requests, current, legacy)
    if only_request is not None:
        matches = matches.filter(F.col("request_id") == only_request)
    elif served is not None:
        matches = matches.join(served, "request_id", "left_anti")
    matches = materialize(matches, "load-requests")
    served_rows(matches, current, legacy).write.mode("append").parquet(landing_path)
    loads = [rows.select("source_file", "loaded_at", F.lit(layout).alias("layout"))
             for rows, layout in ((current, "current"), (legacy, "legacy"))]
    per_load = (loads[0].unionByName(loads[1]).groupBy(F.col("source_file").alias("file_name"), "loaded_at", "layout")
                .agg(F.count(F.lit(1)).alias("rows")))
    return (matches.join(per_load, ["file_name", "loaded_at", "layout"], "left")
            .select("request_id", "file_name", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows_appended")))


def with_source_file(df: DataFrame, column: str = "source_file") -> DataFrame:
    """Tag rows of a file-based DataFrame with the base name of the file they came from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def union_exports(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column absent from a frame is NULL there."""
    if not frames:
        raise ValueError("no exports to union")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def incremental_load(source: DataFrame, file_name: str, landing_path: str) -> int:
    """Append the rows of one named export file (``source_file`` equal to ``file_name``,
    compared exactly) to the landing table; a file with no rows appends nothing and
    returns 0. Loading the same file twice lands it twice."""
    from pyspark.sql import Observation

    rows = Observation(f"append-{file_name}")
    selected = source.filter(F.col("source_file") == F.lit(file_name))
    align_to_landing(selected).observe(rows, F.count(F.lit(1)).alias("n")) \
        .write.mode("append").parquet(landing_path)
    return int(rows.get["n"] or 0)
