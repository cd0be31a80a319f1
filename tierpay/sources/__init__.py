"""Table schemas, typed-table readers, landed JSON payload readers and writers."""
