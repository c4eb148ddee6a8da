"""Structured Streaming jobs over delivered sales files.

Files land in a folder as they are delivered. A Spark file stream tracks
which files are new; its checkpoint makes every file count exactly once
across stops and restarts. Each micro-batch hands its new files to a job's
handler, which types them with the same rules as the batch loader and
updates that job's stored state. Every write is keyed by the micro-batch id,
so a batch replayed after a failure replaces its own output instead of
adding to it.
"""
