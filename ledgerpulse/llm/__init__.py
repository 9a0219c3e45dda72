"""Preparing text corpora for training: filtering, deduplication, scanning, packing and sharding.

Nothing else in the library imports this package. Its operators take and return DataFrames; the
jobs in `queries` apply them to a folder of tables.
"""
