"""Named jobs: each reads the pipeline's tables from a folder and returns the
result DataFrame of one operator or report. Signature: ``job(spark, tables)``
where ``tables`` is the folder holding the Parquet tables."""
