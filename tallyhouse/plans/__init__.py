"""Batch jobs, grouped by domain.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that persist tables also take
``store``, the folder to write them to, which defaults to a new folder. The ``.sql`` file named after a job defines
its expected result in DuckDB SQL, and the tests check the job against it.
"""
