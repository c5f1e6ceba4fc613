"""End-to-end jobs.  Each takes ``(spark, base_dir)`` (the folder holding the
input tables as ``<name>.parquet``), plus keyword parameters, and returns the
job's result as a DataFrame.  Jobs that must also write (text folders, JDBC
tables, keyed stores, quarantined lines) do so under the session's work folder
and return what they wrote."""
