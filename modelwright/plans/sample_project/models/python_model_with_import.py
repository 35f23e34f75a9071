from helpers.arith import multiply
from pyspark.sql import functions as F


def model(ctx, session):
    df = ctx.source("raw", "test_table")
    return df.withColumn("value", multiply(F.col("value"), 2))
