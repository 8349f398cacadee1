"""Queries over stored tables: each function takes ``(spark, tables_dir)``.

``tally.plans.graphs`` covers the edge tables, ``tally.plans.items`` the item
tables, ``tally.plans.jobs`` the end-to-end jobs that load, compute and write
their result tables, and ``tally.plans.streams`` the streaming queries.
"""
