"""Structured Streaming jobs over the landed-responses feed.

Each job is a ``readStream`` over the responses folder and a ``foreachBatch``
sink. Sinks append each micro-batch into its own ``batch_id`` partition with
dynamic partition overwrite, so a batch replayed after a failure replaces
exactly what its first attempt wrote: together with the checkpointed source
offsets this gives exactly-once results across restarts. Keyed tables are
merged on read (latest version per key), which never depends on arrival order.
"""
