"""Build tables and views from named SQL and Python transformations ("models") on Spark.

A model reads declared sources and other models' outputs, takes its own settings and may call
helper modules from its project. It can be written in Spark SQL, with DataFrames, in pandas syntax,
or as pandas code applied per batch or per group; in every case the data work runs on Spark.
"""

from modelwright.project import (
    ModelContext,
    ModelResult,
    Project,
    PythonModel,
    SqlModel,
    Target,
)

__all__ = [
    "ModelContext",
    "ModelResult",
    "Project",
    "PythonModel",
    "SqlModel",
    "Target",
]
