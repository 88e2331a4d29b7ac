"""Readers and writers for the catalogue tables and the stored outputs."""
from reelspark.sources.tables import Tables, read_table, table_path
from reelspark.sources.tsv import read_tsv, write_tsv

__all__ = [
    "Tables", "read_table", "table_path", "read_tsv", "write_tsv",
    
]
