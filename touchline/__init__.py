"""Batch and streaming analytics over football tournament history, built on Spark.

The package turns raw tournament files (editions, match reports, player
appearances and ordered name-repair rules) into curated tables and reports.
Every job is a DataFrame transformation planned by Catalyst; Python runs only
as small per-batch helpers where a rule cannot be written with built-in
functions.
"""
