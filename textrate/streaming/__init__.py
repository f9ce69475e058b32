"""Structured Streaming jobs over arriving rating records and review lines.

Sources are folders that receive Parquet files (a landing zone); each job
keeps its progress in its own checkpoint folder, so a stopped job resumes
where it left off.  Sinks written from ``foreachBatch`` put each micro-batch
in its own ``batch_id=N`` folder with overwrite: a batch that is replayed
after a failure replaces its own output, so every input row lands exactly
once.
"""
