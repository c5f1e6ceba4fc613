"""DataFrame-to-DataFrame operators for each workload.  None of them reads or
writes storage; they accept batch or streaming DataFrames where Spark allows."""
