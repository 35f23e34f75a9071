from pyspark.sql import functions as F


def model(ctx, session):
    """Amounts with the handling charge; the charges are looked up only when the model runs."""
    from surcharges import with_surcharge

    return ctx.source("raw", "test_table").withColumn("value", with_surcharge(F.col("value")))
