"""Column expressions shared by the jobs (text, bytes, Avro payloads)."""
