"""Table readers and the versioned table store."""
