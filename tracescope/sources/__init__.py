"""Sources: the raw trace lines, the period selection over them, and lookups."""
