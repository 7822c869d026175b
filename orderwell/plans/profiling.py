"""Profiling and preparation of landed export rows: shape, missing values, duplicates,
key-column profile, top values, column descriptions, outliers and date coercion.

Every report covers all columns in a fixed number of passes (one wide aggregate, or
one ``unpivot`` into ``(column_name, value)`` pairs), never one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderwell.functions import casting
from orderwell.functions.text import collapse_whitespace
from orderwell.operators.materialize import materialize
from orderwell.operators.quantiles import percentiles_from_counts
from orderwell.schema import EXPORT_HEADERS, LOAD_COLUMNS

#: Text read as a number: optional sign, digits, optional fraction.
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

#: Key export columns profiled by ``key_column_profile`` (label, landed header).
KEY_COLUMNS = [
    ("order_type", "loai_don_hang"),
    ("return_status", "trang_thai_tra_hang_hoan_tien"),
    ("product_name", "ten_san_pham"),
    ("buyer_username", "nguoi_mua"),
    ("order_id", "ma_don_hang"),
    ("order_total", "tong_gia_tri_don_hang_vnd"),
    ("quantity", "so_luong"),
    ("total_product_price", "tong_gia_ban_san_pham"),
]

#: Columns ranked by ``top_values`` (label, landed header, whether NULL counts as a value).
TOP_VALUE_COLUMNS = [
    ("order_type", "loai_don_hang", True),
    ("return_status", "trang_thai_tra_hang_hoan_tien", True),
    ("product_name", "ten_san_pham", False),
]


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _long_values(df: DataFrame, cols: list[str], label: str = "column_name",
                 value: str = "value") -> DataFrame:
    """``(column_name, value)`` pairs for the given string columns, NULLs included."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(label), _q(c).alias(value)) for c in cols]))
    return df.select(pairs.alias("_p")).select(f"_p.{label}", f"_p.{value}")


def table_overview(df: DataFrame) -> DataFrame:
    """Per column in table order: name, Spark type, non-NULL count, plus the table's row
    and column counts on every row. One aggregate pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(_q(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null_count"))
        for i, f in enumerate(fields)]))
    return counts.select(rows.alias("r"), "_rows").select(
        F.col("r.position").cast("int").alias("position"), "r.column_name", "r.data_type",
        F.col("r.non_null_count").cast("bigint").alias("non_null_count"),
        F.col("_rows").cast("bigint").alias("row_count"),
        F.lit(len(fields)).cast("int").alias("column_count"))


def missing_report(df: DataFrame) -> DataFrame:
    """Per column: NULL count and its unrounded percentage of rows (blank is not missing)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_q(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("m"))
                               for i, c in enumerate(cols)]))
    return agg.select(rows.alias("r"), "_rows").select(
        "r.column_name", F.col("r.m").cast("bigint").alias("missing_count"),
        F.when(F.col("_rows") > 0, F.col("r.m") * 100.0 / F.col("_rows")).cast("double")
        .alias("missing_pct"))


def _text_digest(cols: list[str]) -> Column:
    """One digest of several text columns. Each value follows its length, so that different
    rows never give the same text; NULL has a mark of its own."""
    marked = [F.coalesce(F.concat(F.octet_length(_q(c)).cast("string"), F.lit(":"), _q(c)), F.lit("-")) for c in cols]
    return F.unhex(F.sha2(F.concat(*marked), 256)).alias("_text")


def duplicate_count(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row on the content columns (NULL equals NULL).

    By default the content is the export headers plus ``source_file``; the load time and
    row number are left out, so a file landed twice contributes all its rows again.
    Text is compared by its SHA-256 digest, so that rows are not moved in full.
    """
    cols = columns or [c for c in df.columns if c in EXPORT_HEADERS or c == "source_file"]
    text = [c for c in _string_columns(df) if c in cols]
    keys = [_text_digest(text)] if text else []
    groups = df.groupBy(*keys, *[_q(c) for c in cols if c not in text]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def drop_duplicate_rows(df: DataFrame, ignore: list[str] | None = None) -> DataFrame:
    """Keep one of each set of rows equal on every column except ``ignore``."""
    ignore = set(ignore if ignore is not None else ["loaded_at", "source_row"])
    return df.dropDuplicates([c for c in df.columns if c not in ignore])


def null_key_rows(df: DataFrame, key: str = "ma_don_hang", name: str = "ten_san_pham") -> DataFrame:
    """Landed rows whose order id is NULL (a blank id is not NULL), repeats kept."""
    return df.filter(_q(key).isNull()).select(
        "source_file", "loaded_at", "source_row", _q(name).alias("product_name"))


def repeated_keys(df: DataFrame, key: str = "ma_don_hang") -> DataFrame:
    """Every non-NULL key on two or more rows, with its row count (exact repeats counted)."""
    return (df.filter(_q(key).isNotNull()).groupBy(_q(key).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def key_column_profile(df: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Non-NULL, non-blank and distinct counts of the key columns present in ``df``."""
    present = [(label, c) for label, c in (columns or KEY_COLUMNS) if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "column_name string, row_count bigint, non_null_count bigint, "
                "non_empty_count bigint, distinct_count bigint")
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(_q(c)).alias(f"_nn{i}") for i, (_, c) in enumerate(present)],
                  *[F.count_if(collapse_whitespace(_q(c)) != "").alias(f"_ne{i}")
                    for i, (_, c) in enumerate(present)])
    labels = {c: label for label, c in present}
    pairs = _long_values(df, [c for _, c in present]).filter(F.col("value").isNotNull())
    distinct = (pairs.select("column_name", "value").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count")))
    mapping = F.create_map(*[x for c, label in labels.items() for x in (F.lit(c), F.lit(label))])
    distinct = distinct.select(mapping[F.col("column_name")].alias("column_name"), "distinct_count")
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("column_name"), F.col(f"_nn{i}").alias("nn"), F.col(f"_ne{i}").alias("ne"))
        for i, (label, _) in enumerate(present)]))
    base = wide.select(rows.alias("r"), "_rows").select(
        "r.column_name", F.col("_rows").cast("bigint").alias("row_count"),
        F.col("r.nn").cast("bigint").alias("non_null_count"),
        F.col("r.ne").cast("bigint").alias("non_empty_count"))
    return (base.join(F.broadcast(distinct), "column_name", "left")
            .select("column_name", "row_count", "non_null_count", "non_empty_count",
                    F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count")))


def top_values(df: DataFrame, columns: list[tuple[str, str, bool]] | None = None, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column (count descending, then value in byte
    order with NULL first). The top-k cut is applied per map task before the shuffle."""
    cols = [(label, c, keep_null) for label, c, keep_null in (columns or TOP_VALUE_COLUMNS)
            if c in df.columns]
    parts = []
    for label, c, keep_null in cols:
        src = df if keep_null else df.filter(_q(c).isNotNull())
        parts.append(src.groupBy(_q(c).alias("value")).agg(F.count(F.lit(1)).alias("count"))
                     .withColumn("column_name", F.lit(label)))
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("column_name", F.col("rank").cast("int"), "value", F.col("count").cast("bigint")))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """``(column_name, value, count)`` for every non-NULL value of the given columns, in
    one pass: the exploded pairs are combined map-side before they are shuffled, so
    repeated values (most amounts, statuses, names) cost one row per task."""
    return (_long_values(df, cols).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def column_stats(counts: DataFrame) -> DataFrame:
    """Per column from its value counts: non-NULL count, non-numeric count, distinct
    count, most frequent value (lowest in byte order on ties) with its frequency, and
    the mean, sample deviation, minimum and maximum of the values read as numbers."""
    num = F.when(F.col("value").rlike(NUMBER_TEXT), F.col("value").cast("double"))
    first = (counts.groupBy("column_name").agg(
        F.sum("count").alias("count"),
        F.sum(F.when(num.isNull(), F.col("count")).otherwise(0)).alias("non_numeric"),
        F.count(F.lit(1)).alias("distinct"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
        F.sum(num * F.col("count")).alias("_sum"),
        F.sum(F.when(num.isNotNull(), F.col("count"))).alias("_n"),
        F.min(num).alias("min"), F.max(num).alias("max")))
    first = first.withColumn("mean", F.col("_sum") / F.col("_n"))
    spread = (counts.join(F.broadcast(first.select("column_name", "mean")), "column_name")
              .groupBy("column_name")
              .agg(F.sum(F.col("count") * (num - F.col("mean")) * (num - F.col("mean"))).alias("_ss")))
    return (first.join(spread, "column_name", "left")
            .select("column_name", "count", "non_numeric", "distinct",
                    F.col("_top.value").alias("top"), (-F.col("_top.neg")).alias("freq"),
                    "mean", F.when(F.col("_n") >= 2, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("std"),
                    "min", "max",
                    ((F.col("non_numeric") == 0) & (F.col("count") > 0)).alias("is_numeric")))


def _numeric_counts(counts: DataFrame, numeric: list[str]) -> DataFrame:
    """Value counts of the numeric columns re-keyed by the number, duplicates combined."""
    return (counts.filter(F.col("column_name").isin(numeric))
            .groupBy("column_name", F.col("value").cast("double").alias("v"))
            .agg(F.sum("count").alias("count")))


def describe_columns(df: DataFrame) -> DataFrame:
    """Describe every string column: numeric statistics when every non-NULL value is
    number text (exact interpolated quartiles, sample deviation), else distinct count
    and the most frequent value (lowest in byte order on ties)."""
    cols = _string_columns(df)
    counts = materialize(value_counts(df, cols), "describe-counts")
    stats = materialize(column_stats(counts), "describe-stats")
    numeric = [r["column_name"] for r in stats.filter("is_numeric").select("column_name").collect()]
    out = stats
    if numeric:
        quart = percentiles_from_counts(_numeric_counts(counts, numeric), "column_name", "v",
                                        [0.25, 0.5, 0.75], label="describe-quartiles")
        out = out.join(F.broadcast(quart.select("column_name", "p25", "p50", "p75")), "column_name", "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(p) for p in ("p25", "p50", "p75")])
    # Columns without any value never reach the counts; they are text with no values.
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _pos int")
    out = names.join(out, "column_name", "left").orderBy("_pos")
    num = F.coalesce(F.col("is_numeric"), F.lit(False))
    return out.select(
        "column_name", F.when(num, "numeric").otherwise("text").alias("kind"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.when(num, F.col("mean")).alias("mean"),
        F.when(num & (F.col("count") >= 2), F.col("std")).alias("std"),
        F.when(num, F.col("min")).alias("min"),
        F.when(num, F.col("p25")).alias("p25"), F.when(num, F.col("p50")).alias("p50"),
        F.when(num, F.col("p75")).alias("p75"), F.when(num, F.col("max")).alias("max"),
        F.when(~num, F.coalesce(F.col("distinct"), F.lit(0))).cast("bigint").alias("distinct"),
        F.when(~num, F.col("top")).alias("top"),
        F.when(~num, F.col("freq")).cast("bigint").alias("freq"))


def iqr_outliers(df: DataFrame, k: float = 1.5) -> DataFrame:
    """Per numeric string column: limits ``k`` interquartile ranges beyond the exact
    quartiles, and how many values lie strictly below and above them. Removes nothing."""
    cols = _string_columns(df)
    counts = materialize(value_counts(df, cols), "iqr-counts")
    stats = column_stats(counts)
    numeric = [r["column_name"] for r in stats.filter("is_numeric").select("column_name").collect()]
    if not numeric:
        return df.sparkSession.createDataFrame(
            [], "column_name string, lower_limit double, upper_limit double, low_count bigint, high_count bigint")
    values = materialize(_numeric_counts(counts, numeric), "iqr-values")
    q = percentiles_from_counts(values, "column_name", "v", [0.25, 0.75], label="iqr-quartiles")
    limits = q.select("column_name",
                      (F.col("p25") - k * (F.col("p75") - F.col("p25"))).alias("lower_limit"),
                      (F.col("p75") + k * (F.col("p75") - F.col("p25"))).alias("upper_limit"))
    limits = materialize(limits, "iqr-limits")
    counted = (values.join(F.broadcast(limits), "column_name")
               .groupBy("column_name")
               .agg(F.sum(F.when(F.col("v") < F.col("lower_limit"), F.col("count")).otherwise(0)).alias("low_count"),
                    F.sum(F.when(F.col("v") > F.col("upper_limit"), F.col("count")).otherwise(0)).alias("high_count")))
    return (limits.join(counted, "column_name", "left")
            .select("column_name", "lower_limit", "upper_limit",
                    F.coalesce("low_count", F.lit(0)).cast("bigint").alias("low_count"),
                    F.coalesce("high_count", F.lit(0)).cast("bigint").alias("high_count")))


def approx_column_quartiles(df: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate quartiles of every numeric string column in one pass over the data.

    ``percentile_approx`` with ``accuracy`` A returns column values whose rank is within
    n / A of the exact rank (1/A = 0.1% of n by default, ten times inside a 1% bound).
    Columns are numeric when every non-NULL value is number text; counts are exact.
    """
    cols = _string_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        num = F.when(_q(c).rlike(NUMBER_TEXT), _q(c).cast("double"))
        aggs += [F.count(_q(c)).alias(f"n{i}"),
                 F.count_if(_q(c).isNotNull() & ~_q(c).rlike(NUMBER_TEXT)).alias(f"x{i}"),
                 F.percentile_approx(num, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                 F.col(f"x{i}").alias("x"), F.col(f"q{i}").alias("q"))
        for i, c in enumerate(cols)]))
    return (wide.select(rows.alias("r")).select("r.*")
            .filter((F.col("x") == 0) & (F.col("count") > 0))
            .select("column_name", F.col("count").cast("bigint").alias("count"),
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def coerce_date_columns(bronze: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parse each date-named column leniently: ``yyyy-MM-dd HH:mm[:ss]`` or month-first
    ``M/d/yyyy H:mm``; anything else, blank or NULL becomes NULL, never an error."""
    cols = columns or [c for c in bronze.columns if "date" in c or "timestamp" in c]
    return bronze.select(*LOAD_COLUMNS, *[casting.export_time(c, strict=False).alias(c) for c in cols])


def data_quality_report(df: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """The console data-quality report as one long table of ``(section, name, metric,
    value)``: shape, key-column profile, GMV and AOV and the top values."""
    from orderwell.plans.reports import gmv_summary

    def section(frame: DataFrame, name_col: str, section_name: str) -> DataFrame:
        metrics = [c for c in frame.columns if c != name_col]
        stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                                      for m in metrics]))
        return frame.select(F.lit(section_name).alias("section"),
                            F.col(name_col).cast("string").alias("name"), stacked.alias("s")) \
            .select("section", "name", "s.metric", "s.value")

    shape = df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("table").alias("name"), "rows", F.lit(len(df.columns)).alias("columns"))
    out = section(shape, "name", "shape")
    out = out.unionByName(section(key_column_profile(df), "column_name", "key_columns"))
    if lines is not None:
        out = out.unionByName(section(gmv_summary(lines).select(F.lit("orders").alias("name"), "*"),
                                      "name", "gmv"))
    tv = top_values(df).select(F.concat_ws(":", "column_name", F.col("rank").cast("string")).alias("name"),
                               F.coalesce("value", F.lit("<NULL>")).alias("value_text"), "count")
    return out.unionByName(section(tv, "name", "top_values"))



def infer_numeric_columns(df: DataFrame) -> DataFrame:
    """Read string columns whose every non-NULL value is number text as doubles (what a
    type-inferring CSV reader does). One pass decides the columns; no value is moved."""
    cols = _string_columns(df)
    if not cols:
        return df
    # NULL for a column without any value, which stays text.
    found = df.agg(*[F.bool_and(_q(c).rlike(NUMBER_TEXT)).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    numeric = {c for c, is_number in zip(cols, found) if is_number}
    return df.select(*[_q(c).cast("double").alias(c) if c in numeric else _q(c) for c in df.columns])


def impute_missing(df: DataFrame, text_fill: str = "UNKNOWN") -> DataFrame:
    """Fill NULLs: numeric columns with their exact median (integers widen to double),
    text with ``text_fill``, dates and timestamps with the column minimum."""
    from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    dated = [f.name for f in fields if isinstance(f.dataType, (DateType, TimestampType, TimestampNTZType))]
    fills = {}
    if numeric:
        counts = (F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _q(c).cast("double").alias("v"))
                                      for c in numeric])))
        pairs = (df.select(counts.alias("p")).select("p.*").filter(F.col("v").isNotNull())
                 .groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("count")))
        medians = percentiles_from_counts(pairs, "column_name", "v", [0.5], label="impute-medians").collect()
        fills.update({r["column_name"]: r["p50"] for r in medians})
    if dated:
        mins = df.agg(*[F.min(_q(c)).alias(c) for c in dated]).first()
        fills.update({c: mins[c] for c in dated})
    out = []
    for f in fields:
        c = _q(f.name)
        if f.name in numeric:
            out.append(F.coalesce(c.cast("double"), F.lit(fills.get(f.name)).cast("double")).alias(f.name))
        elif isinstance(f.dataType, StringType):
            out.append(F.coalesce(c, F.lit(text_fill)).alias(f.name))
        elif f.name in dated:
            out.append(F.coalesce(c, F.lit(fills[f.name]).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def prepare_dataset(df: DataFrame) -> DataFrame:
    """Clean an export for analysis: drop exact duplicate rows, collapse whitespace in
    text, read number columns as numbers, parse date-named columns, impute the gaps.
    Rows that differ only in whitespace both survive (duplicates are dropped first)."""
    distinct = drop_duplicate_rows(df)
    text = set(_string_columns(distinct))
    # Written once, with clean text: types, medians and minimums each take a pass of their own.
    cleaned = materialize(distinct.select(*[collapse_whitespace(_q(c)).alias(c) if c in text else _q(c)
                                            for c in distinct.columns]), "clean-rows")
    typed = infer_numeric_columns(cleaned)
    dates = [c for c in typed.columns if ("date" in c or "timestamp" in c)
             and isinstance(typed.schema[c].dataType, StringType)]
    parsed = typed.select(*[casting.export_time(_q(c), strict=False).alias(c) if c in dates else _q(c)
                            for c in typed.columns])
    return impute_missing(parsed)
