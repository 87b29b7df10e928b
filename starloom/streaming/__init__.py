"""Structured Streaming versions of the loads: feeds read as streams, state kept safe.

Each stream is a ``readStream`` over a folder of landing files with a
``foreachBatch`` sink that applies the same DataFrame loads as the batch jobs.
"""
