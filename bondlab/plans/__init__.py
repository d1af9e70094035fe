"""End-to-end jobs.  Each job is ``job(spark, root, **params) -> DataFrame``,
where ``root`` is the folder holding the source tables."""
