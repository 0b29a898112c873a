"""Table I/O: declared schemas, files, SQL databases and the table store."""
