"""folio: an incremental file-catalog sync built on Spark DataFrames.

It walks a listed folder tree, stages what is new, copies content while
detecting its type from the bytes, attributes files to accounts by path
prefix, builds each account's folder hierarchy, places documents in it, and
queues PDFs and images for processing. Every step is an idempotent
DataFrame job that partitions across a cluster.
"""
