"""Readers and writers: raw tables, CSV extracts, landed files, routing,
ledgers and the versioned table store."""
