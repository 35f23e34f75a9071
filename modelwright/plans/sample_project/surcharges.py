"""Fixed charges that models add to amounts."""

HANDLING = 20


def with_surcharge(amounts, charge=HANDLING):
    return amounts + charge
