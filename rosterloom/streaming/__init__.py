"""Structured Streaming jobs for incremental ingestion of rows and workbooks.

None of the jobs uses a watermark: a sheet may arrive months late or be redelivered, and must still
be counted exactly once. Each job resumes from its checkpoint without data loss or duplicates.
"""
