"""Tables kept current from streams of source rows.

Each stream is one stateful aggregation whose state lives in Spark's
checkpointed state store, written in update mode through ``foreachBatch``
into a keyed change log (see ``changelog``). Restarting from the same
checkpoint resumes where the stream stopped; a replayed batch rewrites its
own partition of the log, so it changes nothing.
"""
