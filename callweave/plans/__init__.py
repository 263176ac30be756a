"""Predefined jobs. Each takes a SparkSession and a folder of input tables and returns a DataFrame.

The ``sql`` folder contains equivalent DuckDB queries; the tests compare the results of the two.
"""
