"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the available data in several micro-batches and then returns its table. Rerunning
with the same ``output`` resumes after the last committed batch. Late data is never dropped, so
there are no watermarks, and all state is persisted under ``output``.
"""
