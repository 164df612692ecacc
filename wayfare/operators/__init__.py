"""Table operators: ``DataFrame -> DataFrame`` functions composed into jobs."""
