"""Record operators: ``DataFrame -> DataFrame`` steps of the jobs."""
