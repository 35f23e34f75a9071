from pyspark.sql import functions as F

from modelwright.operators.align import align_by_position


def model(ctx, session):
    """Each source row plus its own row of the plus-10 view, times the configured multiplier.

    Rows pair by their place in the same total order on both sides (id, value, name), which the
    view's row-wise projection preserves; repeated ids therefore pair with their own image.
    """
    source = ctx.source("raw", "test_table")
    view = ctx.ref("sql_model_view")
    multiplier = int(ctx.config.get("multiplier"))
    order = [F.col("id"), F.col("value").asc_nulls_first(), F.col("name").asc_nulls_first()]
    return align_by_position(
        view, order, source.select("id", "name", "value"), order,
        {"value": (F.col("other_value") + F.col("value")) * F.lit(multiplier)},
        keep=["id", "name", "value"],
    )
