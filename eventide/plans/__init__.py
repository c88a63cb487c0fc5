"""Ready-made jobs, one function ``(spark, landing_dir) -> DataFrame`` per query, with reference SQL in ``sql/``."""
