def model(ctx, session):
    """A result with a column but no rows."""
    return session.createDataFrame([], "col string")
