"""Jobs, grouped by subject. Each takes ``(spark, data_dir)`` and returns its report as a DataFrame.

``data_dir`` is a ledger or a plain directory of ``<table>.parquet`` tables. Jobs that modify tables
also take ``ledger_dir``, where they publish their output. If it is omitted, the job does a dry run: all
writes go to a scratch ledger and ``data_dir`` is left unchanged.
"""
