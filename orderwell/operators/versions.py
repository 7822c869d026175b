"""Turn repeated observations of a row into its versions, each with the period it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(seen: DataFrame, keys: list[str], values: list[str], at: str) -> DataFrame:
    """Merge consecutive observations with equal ``values`` into one version.

    ``seen`` has one row per key and time ``at``. Result: keys, ``version`` (1, 2, ... per
    key), values, ``valid_from``, ``valid_to`` (when the next version begins; NULL for the
    last) and ``is_current``. NULL equals NULL, in keys and values. A value that comes back
    later starts a new version. A key's observations are sorted in one task.
    """
    order = Window.partitionBy(*keys).orderBy(at)
    own = F.struct(*values)
    changed = seen.withColumn("_before", F.lag(own).over(order)).filter(~own.eqNullSafe(F.col("_before")))
    ends = F.lead(at).over(order)
    return changed.select(*keys, F.row_number().over(order).cast("long").alias("version"), *values,
                          F.col(at).alias("valid_from"), ends.alias("valid_to"), ends.isNull().alias("is_current"))
