"""Structured Streaming jobs over delivery files.

Every job reads new delivery files with ``readStream`` and an explicit
schema, and handles each micro-batch in ``foreachBatch``.  A micro-batch may
hold several deliveries; the per-delivery rules (marks, watermarks, first
arrival) are applied to them in arrival order inside the batch, so the
result does not depend on how files were grouped into batches.  Outputs are
written per batch and made visible by a commit marker, so a batch replayed
after a restart (``foreachBatch`` is at-least-once) is recognised and
skipped; progress lives in the query's checkpoint folder.
"""
