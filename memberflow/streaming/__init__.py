"""Structured Streaming jobs over the increment feed.

Increment files land in a folder in arrival order; ``increment_stream``
reads them as a stream.  Each job runs ``foreachBatch`` and writes its
per-batch results through a ``BatchStore``, which makes every micro-batch
idempotent: a batch that is run again after a failure writes a new attempt
and only one committed attempt per batch is ever read.  Together with the
stream's own checkpoint this gives exactly-once results across restarts.
"""
