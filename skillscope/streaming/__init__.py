"""Structured Streaming jobs. Each reads its source with a declared schema,
keeps its tables up to date in ``foreachBatch`` and records progress in a
checkpoint folder. Every table written from micro-batch ``b`` is committed as
version ``b + 1``, and a version that is already committed is skipped, so a
restart after a stop neither loses nor re-applies a micro-batch."""
