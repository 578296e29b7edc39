"""Ready-to-run jobs. Each takes ``(spark, base)``, where ``base`` is a folder of
Parquet tables named ``<table>.parquet``, and returns a DataFrame."""
