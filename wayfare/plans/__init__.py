"""Jobs: each public function takes ``(spark, tables_dir)`` plus optional parameters,
reads the tables it needs from ``tables_dir`` and returns its result DataFrame."""
