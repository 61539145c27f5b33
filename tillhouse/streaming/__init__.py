"""Structured Streaming versions of the incremental loads.

Sources are file streams of landing batches.  Sinks are ``foreachBatch``
writers into a :class:`~tillhouse.sources.store.TableStore`: each micro-batch
commits under its batch id, and a batch id that already committed is
skipped, so a query restarted from its checkpoint after a stop neither loses
nor duplicates output.
"""
