"""Set malformed export rows aside, so that one bad cell doesn't stop a refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions import casting
from orderwell.plans.profiling import NUMBER_TEXT
from orderwell.schema import EXPORT_COLUMNS, LOAD_COLUMNS, MONEY, MONEY_COLUMNS, TIME_COLUMNS, WEIGHT

#: A time of the export, in either of its two formats.
TIME_TEXT = r"^(\d{4}-\d{2}-\d{2} \d{2}|\d{1,2}/\d{1,2}/\d{4} \d{1,2}):\d{2}(:\d{2})?\z"


def _reason(name: str, cell: Column) -> Column | None:
    """What is wrong with a cell, or NULL; None for columns that can't be bad."""
    text = F.trim(cell)
    if name == "order_id":
        return F.when(cell.isNull(), "missing")
    if name in TIME_COLUMNS:
        good = text.rlike(TIME_TEXT) & casting.export_time(cell, strict=False).isNotNull()
        return F.when(cell.isNotNull() & ~good, "not a time")
    kind = MONEY if name in MONEY_COLUMNS else {"product_weight": WEIGHT, "quantity": "int"}.get(name)
    if kind is None:
        return None
    pattern = r"^[+-]?[0-9]+\z" if kind == "int" else NUMBER_TEXT
    return F.when(cell.isNotNull() & ~(text.rlike(pattern) & text.try_cast(kind).isNotNull()), "not a number")


def bad_cells(row_columns: list[str]) -> Column:
    """An array of the row's bad cells: ``column_name``, ``value`` and ``reason``."""
    found = [(raw, _reason(name, F.col(f"`{raw}`"))) for raw, name in EXPORT_COLUMNS if raw in row_columns]
    cells = [F.when(reason.isNotNull(), F.struct(F.lit(raw).alias("column_name"), F.col(f"`{raw}`").alias("value"),
                                                 reason.alias("reason"))) for raw, reason in found if reason is not None]
    return F.array_compact(F.array(*cells))


def quarantine_bad_exports(exports: DataFrame, path: str) -> DataFrame:
    """Write the good rows below ``path`` as table ``clean`` and those with a bad cell as
    ``quarantine``, both unchanged and whole, and return the bad cells with their reason.

    Checked are the order id and all cells that silver order lines read as a number or time.
    Copies of a row are kept in the tables but reported once. An error is raised if the two
    tables don't add up to the input.
    """
    spark, cells = exports.sparkSession, bad_cells(exports.columns)
    for table, wanted in (("clean", F.size(cells) == 0), ("quarantine", F.size(cells) > 0)):
        exports.filter(wanted).write.mode("errorifexists").parquet(f"{path}/{table}")
    clean, bad = (spark.read.schema(exports.schema).parquet(f"{path}/{table}") for table in ("clean", "quarantine"))
    total, kept, aside = exports.count(), clean.count(), bad.count()
    if kept + aside != total:
        raise RuntimeError(f"{kept} clean and {aside} bad rows don't add up to {total}")
    return bad.select(*LOAD_COLUMNS, F.inline(cells)).distinct()
