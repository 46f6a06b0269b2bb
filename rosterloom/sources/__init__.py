"""Readers for workbooks, batches of raw rows and stored tables."""
