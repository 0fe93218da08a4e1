"""Structured Streaming jobs over arriving reports, track files, lyrics and phrases.

Every job reads a file stream with a declared schema, keeps its progress in
a checkpoint folder and handles each micro-batch with ``foreachBatch``:

1. new rows are appended to a landing table after an anti-join against what
   is already stored, so a batch replayed after a stop adds nothing twice;
2. outputs keyed by partition (day, user bucket, file, track bucket) are
   recomputed for the partitions the batch touched, from the landing table,
   and written with dynamic partition overwrite: rows are updated in place
   and late data lands in its own partition.

Both steps are idempotent, so at-least-once batch replay gives exactly-once
results.
"""
