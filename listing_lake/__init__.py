"""Property-listing lake on Spark.

Extracts listing cards from stored result pages, lands them as daily raw
snapshots, parses Vietnamese price, area and address text into typed columns,
keeps one row per listing URL, merges new listings insert-only into a published
table, and answers market questions over it.  Every stage is a Spark DataFrame
transformation; Python runs on executors only to parse HTML.
"""

__version__ = "0.1.0"
