from pyspark.sql.types import StructType


def model(ctx, session):
    """A result without columns and rows."""
    return session.createDataFrame([], StructType())
