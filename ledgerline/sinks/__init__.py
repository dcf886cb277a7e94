"""Writers: topic dumps, keyed upsert tables and text files."""
