"""Readers and writers: feed tables, CSV text and files, and warehouse tables."""
