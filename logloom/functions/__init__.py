"""Column expressions: tokenising, byte decoding, URL hosts, IPv4 numbers,
log-time parsing and event-code names.  All are built-in Spark expressions, so
they run inside whole-stage code generation with no Python per row."""
