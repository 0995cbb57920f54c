"""Jobs: each public function takes ``(spark, data_dir)`` and returns the job's DataFrame.

``data_dir`` is the folder holding the stored tables as
``<data_dir>/<table>.parquet``. Functions build lazy plans; the caller
decides when to run them.
"""
