"""Structured Streaming versions of the incremental jobs.

Each job reads its table as a file stream, keeps its state in Spark's state
store under a checkpoint folder, and writes every micro-batch with
``foreachBatch`` into a folder named by the batch id. A batch replayed after
a failure overwrites its own folder, so output is written exactly once, and a
restart with the same checkpoint resumes where the last run stopped.
"""
