"""Batch jobs. Each takes a SparkSession and an input path, and returns its result as a DataFrame.

Jobs that write data also take an ``output`` directory. If it is omitted, they use a temporary
directory that lasts for the lifetime of the application.
"""
