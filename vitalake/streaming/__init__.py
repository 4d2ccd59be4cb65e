"""Incremental jobs over files landing in the lake."""
