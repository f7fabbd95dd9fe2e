"""The utility-billing preset.

Each public function of the modules here answers one question about the
billing tables stored under a folder (``<base>/<table>.parquet``) and takes
``(spark, base)`` plus optional parameters, returning a DataFrame.  The SQL
files in ``sunset/billing/sql`` state the same answers for a single-node SQL
engine and serve as independent checks in the test suite.
"""
