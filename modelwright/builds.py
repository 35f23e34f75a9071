"""Results of builds, stored so that a later session can carry on where a build stopped.

Every build appends one row per model and event to a table beside the project's relations: first that
it is planned, then how it ended. A driver that is lost in between leaves the plan behind, so
the models it never reached count as not built.
"""

from __future__ import annotations

import time
import uuid
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwright.materialize import quote, relation_kind

if TYPE_CHECKING:
    from modelwright.project import ModelResult, Project

RECORD = ("build string, recorded_ns bigint, model string, relation string, materialized string, status string, "
          "rows_written bigint, error string")


class BuildHistory:
    """The stored results of one project's builds, by its target."""

    def __init__(self, project: Project):
        self.project = project

    @property
    def relation(self) -> str:
        return self.project.physical_name(self.project.target_schema, "modelwright_builds")

    def table(self) -> DataFrame:
        """All records, oldest first to be told by ``recorded_ns``; no rows before the first build."""
        spark = self.project.spark
        if relation_kind(spark, self.relation) is None:
            return spark.createDataFrame([], RECORD)
        return spark.table(quote(self.relation))

    def record(self, build: str, results: list[ModelResult]) -> None:
        now = time.time_ns()
        rows = [(build, now, r.model, r.relation, r.materialized, r.status, r.rows_written, r.error) for r in results]
        self.project.spark.createDataFrame(rows, RECORD).coalesce(1).write.mode("append").format("parquet").saveAsTable(
            quote(self.relation))

    def latest(self) -> DataFrame:
        """One row per model: what its last record says."""
        last = F.max_by(F.struct("build", "status", "rows_written", "error"), "recorded_ns")
        return self.table().groupBy("model").agg(last.alias("last")).select("model", "last.*")

    def built(self) -> set[str]:
        """Names of the models whose last record is a success."""
        return {row.model for row in self.latest().filter("status = 'success'").select("model").toLocalIterator()}


def new_build_name() -> str:
    return uuid.uuid4().hex[:12]
