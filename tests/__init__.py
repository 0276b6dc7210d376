"""Tests for the postgrove library."""
