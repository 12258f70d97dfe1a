"""Sources: files, relational tables and message topics, each as a DataFrame."""

from quotelake.sources.files import read_csv, read_delimited, read_fields, read_table, read_ticks, read_tokens, stream_table
from quotelake.sources.jdbc import read_jdbc_query, read_jdbc_table

__all__ = [
    "read_csv", "read_delimited", "read_fields", "read_table", "read_ticks", "read_tokens", "stream_table",
    "read_jdbc_query", "read_jdbc_table",
    
]
