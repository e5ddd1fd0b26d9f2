"""Predefined queries over the shop dataset's matrices. Each takes a SparkSession and the dataset directory.

Queries that run a full job write to scratch space and read the output back. Most queries have an
accompanying constant with the equivalent DuckDB SQL, which the tests use as a reference.
"""
