"""Writers: delimited text, one folder per key, JDBC tables and keyed stores
that streaming jobs upsert into."""
