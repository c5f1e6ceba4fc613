"""Readers: parquet tables, text files, delimited layouts, message topics,
collector events, sockets, JDBC tables and search-index exports."""
