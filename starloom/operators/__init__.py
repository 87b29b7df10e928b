"""Generic table operators: upserts, anti joins, type 2 history, lookups, dense ids.

They take column names as arguments and know nothing about the e-commerce model.
"""
