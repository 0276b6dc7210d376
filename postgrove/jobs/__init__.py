"""Batch jobs that read from one location and write to another."""
