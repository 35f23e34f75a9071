"""SQL models over the source tables: filters, joins, set operations, top-k and windows.

Each model is plain Spark SQL over the tables it names; Catalyst pushes the filters into the
Parquet scans and prunes unused columns. ``*_SPARK`` is the model text; ``*_SQL`` states the same
result for DuckDB and is used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwright.operators.windows import by_group_size, with_lags, with_rank
from modelwright.sources.tables import read_table


def run_sql_model(spark: SparkSession, data_dir: str, sql: str, tables: list[str]) -> DataFrame:
    """Run ``sql`` with each ``{table}`` in it standing for that table; no view is left behind."""
    return spark.sql(sql, **{table: read_table(spark, data_dir, table) for table in tables})


SQL_FILTER_SPARK = """
SELECT id, name, value FROM {test_table}
WHERE value BETWEEN 100000 AND 5000000 AND (startswith(name, 'ka') OR name = 'velmora')"""

SQL_FILTER_SQL = """
SELECT id, name, value FROM test_table
WHERE value BETWEEN 100000 AND 5000000 AND (starts_with(name, 'ka') OR name = 'velmora')"""


def sql_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with 100,000 <= value <= 5,000,000 whose name starts with 'ka' or is 'velmora'."""
    return run_sql_model(spark, data_dir, SQL_FILTER_SPARK, ["test_table"])


# The model is written so that a source id holding a large share of the rows cannot stall one
# task: source rows meet peers in an inner join (whose skewed partitions adaptive execution can
# split on either side), peers without a match are found with an anti join against the distinct
# matched ids, and the ids to exclude are de-duplicated before their anti join.
SQL_JOIN_SPARK = """
WITH eligible AS (
  SELECT p.id, p.value FROM {peer_table} p
  LEFT ANTI JOIN (SELECT DISTINCT id FROM {test_table} WHERE name IS NULL) nameless ON nameless.id = p.id),
matches AS (
  SELECT e.id AS p_id, t.value AS t_value FROM eligible e JOIN {test_table} t ON t.id = e.id AND t.value > e.value)
SELECT p_id, t_value FROM matches
UNION ALL
SELECT e.id AS p_id, CAST(NULL AS BIGINT) AS t_value FROM eligible e
LEFT ANTI JOIN (SELECT DISTINCT p_id FROM matches) matched ON matched.p_id = e.id"""

SQL_JOIN_SQL = """
SELECT p.id AS p_id, t.value AS t_value
FROM peer_table p LEFT JOIN test_table t ON t.id = p.id AND t.value > p.value
WHERE NOT EXISTS (SELECT 1 FROM test_table u WHERE u.id = p.id AND u.name IS NULL)"""


def sql_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer rows joined to larger-valued source rows of the same id, except ids with a nameless row."""
    return run_sql_model(spark, data_dir, SQL_JOIN_SPARK, ["test_table", "peer_table"])


SQL_SET_OPS_SPARK = """
SELECT id FROM (
  (SELECT id FROM {test_table} WHERE value > 0 UNION SELECT id FROM {peer_table})
  INTERSECT
  (SELECT id FROM {test_table} WHERE name = 'velmora' UNION SELECT id FROM {peer_table} WHERE name = 'velmora')
) WHERE id % 5 <> 0"""

SQL_SET_OPS_SQL = SQL_SET_OPS_SPARK.format(test_table="test_table", peer_table="peer_table")


def sql_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ids in ((positive source ids ∪ peer ids) ∩ 'velmora' ids) not divisible by 5."""
    return run_sql_model(spark, data_dir, SQL_SET_OPS_SPARK, ["test_table", "peer_table"])


SQL_TOP_K_SPARK = """
SELECT CAST(row_number() OVER (ORDER BY value DESC, id ASC, name ASC NULLS LAST) AS INT) AS pos, id, name, value
FROM (SELECT id, name, value FROM {test_table} WHERE value IS NOT NULL
      ORDER BY value DESC, id ASC, name ASC NULLS LAST LIMIT 10)"""

SQL_TOP_K_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value DESC, id ASC, name ASC NULLS LAST) AS INTEGER) AS pos, id, name, value
FROM (SELECT id, name, value FROM test_table WHERE value IS NOT NULL
      ORDER BY value DESC, id ASC, name ASC NULLS LAST LIMIT 10)"""


def sql_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten rows with the highest values (ties by id, then name), numbered 1 to 10."""
    return run_sql_model(spark, data_dir, SQL_TOP_K_SPARK, ["test_table"])


SQL_WINDOW_SQL = """
SELECT id, name,
       CAST(rank() OVER (PARTITION BY name ORDER BY value ASC NULLS FIRST) AS BIGINT) AS rnk,
       lag(value) OVER (PARTITION BY name ORDER BY id, value ASC NULLS FIRST) AS prev,
       max(value) OVER (PARTITION BY name ORDER BY id, value ASC NULLS FIRST
                        ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS peak
FROM test_table"""

def sql_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: rank by value, previous value and running three-row maximum in (id, value) order.

    A large name is split over tasks instead of forming one window partition
    (see ``operators.windows``).
    """
    rows = read_table(spark, data_dir, "test_table").select("id", "name", "value")
    order = [F.col("id"), F.col("value").asc_nulls_first()]

    def ranked(part: DataFrame, split: bool) -> DataFrame:
        return with_rank(with_lags(part, order, ["name"], "value", 2, split=split), "value", ["name"], "rnk", split=split)

    whole, large = by_group_size(rows, ["name"])
    return ranked(whole, split=False).unionByName(ranked(large, split=True)).select(
        "id", "name", "rnk", F.col("value_lag1").alias("prev"),
        F.greatest("value", "value_lag1", "value_lag2").alias("peak"),
    )
