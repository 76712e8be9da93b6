"""Structured Streaming jobs: landing ingest, running totals and de-duplication.

Results are written exactly once: either by Spark's file sink (whose log
records which files belong to each batch) or, for ``foreachBatch`` jobs, as a
committed snapshot per batch id, so a replayed batch after a restart is
recognised and skipped instead of written twice.
"""
