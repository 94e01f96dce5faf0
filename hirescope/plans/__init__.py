"""Batch jobs over a folder of tables, one function per question.

Every job has the signature ``job(spark, root, ...) -> DataFrame`` where
``root`` is the folder holding the Parquet tables (``job_data``,
``job_messages``, ``listing_pages``, ``title_rules``, ``pages``).
"""
