"""Readers and writers for the storage formats of posts and results."""
