"""Batch queries per pipeline, their reference SQL, and batch jobs."""
