"""Preparation of text and vectors for training language models.

Each module holds one operator and the job that applies it to a folder of
tables.  Every operator takes and returns DataFrames, reads whole tables and
whole texts, and keeps intermediate tables in the shared folder named by
``spark.checkpoint.dir``, so that a lost executor costs a task and not a job.
"""
