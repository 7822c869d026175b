"""Readers for the landed order tables kept as Parquet folders or files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

EXPORT_ROWS = "export_rows"
LEGACY_EXPORT_ROWS = "legacy_export_rows"
EXPORT_FILES = "export_files"
RULE_TERMS = "rule_terms"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_if_there(spark: SparkSession, path: str, schema: str, kind: str = "parquet") -> DataFrame:
    """The rows below ``path``, none if nothing was ever written there. Any other trouble,
    such as a damaged file or a refused access, is an error."""
    try:
        return spark.read.schema(schema).format(kind).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current-layout export rows as landed (61 text columns plus load columns)."""
    return read_table(spark, data_dir, EXPORT_ROWS)


def legacy_export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Older-layout export rows with drifted headers."""
    return read_table(spark, data_dir, LEGACY_EXPORT_ROWS)


def export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests in arrival order."""
    return read_table(spark, data_dir, EXPORT_FILES)


def rule_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification vocabularies and bands."""
    return read_table(spark, data_dir, RULE_TERMS)
