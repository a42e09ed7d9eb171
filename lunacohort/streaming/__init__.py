"""Structured Streaming jobs: continuous ingest and an incrementally kept current table.

Each job reads delivered files as a file stream. Every micro-batch writes its output once, to a
``.../batch_id=<n>`` folder; a batch that is repeated after a stop finds it there, so nothing is lost
or doubled. The checkpoint records which batches are done and holds what Spark remembers between them.
"""
