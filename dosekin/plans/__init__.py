"""The jobs. Each takes a session and a source of input tables, and returns its result.

Jobs that publish take an ``output`` location too; without one they write into the run's workspace.
Beside a job lies, where SQL can state it, an independent DuckDB query that the tests hold it to.
"""
