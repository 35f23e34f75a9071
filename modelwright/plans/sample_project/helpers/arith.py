"""Conversions of amounts, for Spark columns and pandas series alike."""


def multiply(amounts, times):
    return times * amounts
