"""Structured Streaming jobs: upload bodies and summary requests read as streams.

Every stream uses ``foreachBatch`` with writes keyed by the micro-batch id: a batch that runs
again after a failure overwrites its own output instead of adding to it, and the checkpoint
records which input files each batch id covers. No watermark is set, because a message of any
age must still count; the state lives in the written tables, not in the stream.
"""
