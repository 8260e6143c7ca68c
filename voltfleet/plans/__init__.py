"""Warehouse jobs.  Each ``*_job(spark, root)`` reads the landed tables under
``root`` and returns the job's result as a lazy DataFrame; the pure transforms
beside them take and return DataFrames so they compose and test in isolation.
"""
