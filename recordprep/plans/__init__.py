"""Jobs and reports, each a function of ``(spark, data_dir)``."""
