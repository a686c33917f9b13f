"""Reading stored tables and raw uploads; writing and merging the fix store."""
