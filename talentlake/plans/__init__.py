"""Queries of the warehouse: each public function takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
