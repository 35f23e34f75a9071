"""Reading inputs: raw tables registered as catalog sources, and source declarations."""

from modelwright.sources.tables import read_table, register_table

__all__ = ["read_table", "register_table"]
