"""Batch jobs, with one package per topic.

Each job has a DataFrame transformation that holds the logic, and a ``(spark, data_dir)`` entry
point that runs it on the tables in a data directory.
"""
