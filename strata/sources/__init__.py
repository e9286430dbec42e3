"""Landing readers, lookups and layer-table storage."""
