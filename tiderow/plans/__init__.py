"""Runnable jobs and reports over a folder of tables.

Every public function here takes ``(spark, tables_dir)`` -- the folder that
holds the Parquet tables -- and returns a DataFrame.  Jobs that also write
outputs (quarantine folders, text sinks, rewritten tables) write them into new
subfolders of a fresh run folder below ``spark.checkpoint.dir`` (or of an
``out_dir`` argument) and return what they wrote.  Batch writes never
overwrite: an existing target fails the job rather than being replaced.
"""
