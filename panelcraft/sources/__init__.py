"""Declared schemas and readers/writers for the source tables."""

from panelcraft.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
