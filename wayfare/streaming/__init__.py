"""Structured Streaming jobs over trips arriving as files.

Every job reads a folder of Parquet or CSV drops with ``readStream`` and an
explicit schema, keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` in a way that a replayed micro-batch cannot apply twice:

* running aggregates keep Spark's own state and emit updated rows; each batch's
  rows go to a folder named by the batch id (rewritten, not added, on a replay),
  and the current table is the newest row per key (``run_counts``);
* merges (newest version per trip, latest trips per region) are idempotent:
  applying a batch again yields the same table;
* appends to the trips table record the ids they use per batch, so a replayed
  batch finds its rows already stored and adds nothing.

``run_until_caught_up`` processes everything available and stops
(``trigger(availableNow=True)``), which is how a scheduled run or a test drives
a stream; a long-running deployment uses a processing-time trigger instead.
"""
