"""Table schemas, readers and the versioned table store."""
