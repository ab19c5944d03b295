"""Readers: the lake's Parquet tables, raw JSON post files and media folders."""
from postlake.sources.tables import read_layer, read_table

__all__ = [ "read_layer", "read_table"]
