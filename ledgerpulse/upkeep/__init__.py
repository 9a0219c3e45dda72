"""Table maintenance jobs: loads, checks, merges, refreshes and backfills.

Each job writes under `output` and can be safely interrupted and rerun with the same folder.
"""
