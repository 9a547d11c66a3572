"""Incremental processing of the order-line feed.

* ``feed``        -- the feed as a Structured Streaming source
* ``ingest``      -- exactly-once ingestion and running aggregates
* ``update_sink`` -- an idempotent sink for update-mode aggregates
* ``upsert``      -- day-by-day merge of a dimension into a stored table
"""
