"""Incremental versions of the reports, built on Structured Streaming.

Every job follows one pattern (:class:`~lakemirror.streaming.sink.PartialAggregateSink`): each
micro-batch is reduced to partial aggregates that merge with max, min and sum, and written under
its batch id. A replayed batch (after a failure or restart) rewrites the same folder, so results
are exactly-once; the merged view over all folders equals the batch report over the whole input,
whatever the order or batching of rows. Source offsets and deduplication state live in the
streaming checkpoint, so a stopped job resumes where it left off.
"""
