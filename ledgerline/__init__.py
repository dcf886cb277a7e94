"""ledgerline: keyed event streams and changelog tables on Spark.

The library reads message-log dumps (the key/value/topic/partition/offset
envelope), relational span tables and Avro schema tables, and turns them into
counts, latest-value tables, decoded feeds, exports and health reports.  Every
job is a DataFrame plan; the streaming forms run as Structured Streaming
queries with checkpointed state.
"""

__version__ = "0.1.0"
