"""Column functions for cleaning text: white space, case, and normalized name keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed from both ends: Unicode white space plus the ASCII separators \x1c-\x1f,
# matching what Python's str.strip() removes.
_EDGE_SPACE = r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(col: Column) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces too, not only ' ')."""
    return F.regexp_replace(col, "(?U)" + _EDGE_SPACE, "")


def clean_lower(col: Column) -> Column:
    """Trimmed and lower-cased, for comparing labels such as status or language."""
    return F.lower(strip_space(col))


def clean_upper(col: Column) -> Column:
    return F.upper(strip_space(col))


def python_name_key(name: str | None) -> str | None:
    """NFC form, surrounding white space removed, full Unicode lower case; empty gives None."""
    if name is None:
        return None
    key = unicodedata.normalize("NFC", name).strip().lower()
    return key or None


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(python_name_key, na_action="ignore")


# Normalized name key, so that case, surrounding white space and composed versus decomposed
# accents do not matter. Apply it to distinct names (after pre-aggregating by the raw name):
# the Python work then scales with the vocabulary, not the rows. It is marked nondeterministic
# only so that the optimizer keeps it where it is written: a filter on the key would otherwise
# be pushed below the aggregation and run the UDF on every row.
name_key = F.pandas_udf(_name_keys, T.StringType()).asNondeterministic()
