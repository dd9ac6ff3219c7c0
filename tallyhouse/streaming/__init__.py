"""Structured Streaming jobs.

Every job is a function of ``(spark, data_dir, store)``. It processes the files that have arrived since its last
run, stops, and returns its stored result. Its tables and checkpoints live in ``store``, so calling it again with the
same folder resumes the stream, even after a failure. Without ``store``, it starts from scratch in a new folder.
The stored data depends on the job's other parameters, so changing any of them requires a new ``store``.

Unless a job documents otherwise, late rows are never dropped, and the result doesn't depend on arrival order or on
how the files are split into micro-batches.
"""
