"""Batch jobs that read and write lake tables and are safe to rerun."""
