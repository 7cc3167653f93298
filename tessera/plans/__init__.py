"""End-to-end jobs. Each takes ``(spark, base_dir)``, where ``base_dir`` is a
table folder holding ``<table>.parquet`` datasets, and returns a DataFrame."""
