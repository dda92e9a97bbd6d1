"""The jobs, one module per data domain, plus the end-to-end runs from raw text.

Each module offers DataFrame-level functions, ``*_query(spark, data_dir)``
runners over the stored tables, reference SQL where a result is exact, and
``run_*`` functions that write text output in the job's layout.
"""
