"""Jobs, organized by domain.

In each package, the job modules take DataFrames and tables. ``queries`` connects them to a directory of source
tables as functions of ``(spark, data_dir)``, and ``sql`` provides equivalent reference SQL for the tests.
"""
