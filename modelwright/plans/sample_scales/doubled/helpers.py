FACTOR = 2


def scale(amounts):
    """Amounts in this project's unit."""
    return amounts * FACTOR
