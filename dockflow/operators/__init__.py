"""Generic DataFrame operators: no knowledge of bikes, only of columns.

Deduplication, newest capture, size-checked joins, type 2 history, unknown
members, incremental upserts and data-quality checks.
"""
