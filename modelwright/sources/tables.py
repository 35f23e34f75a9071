"""Register files as catalog tables and read tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelwright.materialize import quote, relation_kind


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` lazily; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def register_table(spark: SparkSession, relation: str, path: str, fmt: str = "parquet") -> str:
    """Register files at ``path`` as an external catalog table named ``relation``.

    Only metadata is written: the data stays where it is and every read scans it anew, so views
    built on the table follow later changes to the files. Catalog views may refer to it, which
    they cannot do for temporary views.
    """
    if relation_kind(spark, relation) is None:
        spark.catalog.createTable(quote(relation), path=path, source=fmt)
    return relation
