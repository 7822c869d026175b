"""Conform drifting export headers to the standard layout.

Only column *names* are handled here (a few dozen strings from the file schema); the
rows themselves are renamed with one ``select`` and stay on the executors.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.schema import EXPORT_COLUMNS, LOAD_COLUMNS


@dataclass(frozen=True)
class HeaderMatch:
    source_header: str
    column_name: str
    rule: int
    matched: bool
    export_header: str | None


def _nfc(text: str) -> str:
    return unicodedata.normalize("NFC", text)


def match_header(header: str, mapping: list[tuple[str, str]] = EXPORT_COLUMNS) -> HeaderMatch:
    """Rule 1: equal after Unicode NFC. Rule 2: the first mapping entry whose header
    contains the column's or is contained in it. Rule 3: lower case with spaces and
    ``/`` turned into ``_``, reported as unmatched."""
    h = _nfc(header)
    for raw, name in mapping:
        if _nfc(raw) == h:
            return HeaderMatch(header, name, 1, True, raw)
    for raw, name in mapping:
        m = _nfc(raw)
        if h in m or m in h:
            return HeaderMatch(header, name, 2, True, raw)
    fallback = header.lower().replace(" ", "_").replace("/", "_")
    return HeaderMatch(header, fallback, 3, False, None)


def conform_headers(headers: list[str], mapping: list[tuple[str, str]] = EXPORT_COLUMNS) -> list[HeaderMatch]:
    """Match every header; two headers receiving one name is an error."""
    matches = [match_header(h, mapping) for h in headers]
    seen: dict[str, str] = {}
    for m in matches:
        if m.column_name in seen:
            raise ValueError(f"headers {seen[m.column_name]!r} and {m.source_header!r} "
                             f"both map to {m.column_name!r}")
        seen[m.column_name] = m.source_header
    return matches


def header_report(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per data header of ``df``: the standard name, the rule used and whether
    it matched."""
    headers = [c for c in df.columns if c not in LOAD_COLUMNS]
    rows = [(m.source_header, m.column_name, m.rule, m.matched) for m in conform_headers(headers)]
    return spark.createDataFrame(rows, "source_header string, column_name string, rule int, matched boolean")


def conform_to_export_layout(df: DataFrame) -> DataFrame:
    """Rename matched headers to the standard export headers, add absent ones as NULL
    text and keep the load columns. Headers that match nothing (``header_report`` lists
    them) follow as text under the names they fall back to."""
    matches = conform_headers([c for c in df.columns if c not in LOAD_COLUMNS])
    by_export = {m.export_header: m.source_header for m in matches if m.matched}
    more = [F.col(f"`{m.source_header}`").cast("string").alias(m.column_name) for m in matches if not m.matched]
    cols = [F.col(f"`{by_export[raw]}`").cast("string").alias(raw) if raw in by_export
            else F.lit(None).cast("string").alias(raw) for raw, _ in EXPORT_COLUMNS]
    return df.select(*cols, *[F.col(c) for c in LOAD_COLUMNS], *more)
