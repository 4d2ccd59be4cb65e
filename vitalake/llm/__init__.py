"""Preparing text corpora for training language models.

One module per operator, each over a table of documents: secret scans, shard
placement, near-duplicate groups, quality scores, quality rules, licence scans,
language identification, benchmark decontamination, source mixing and removal of
repeated passages. ``queries`` binds them to a folder of tables.
"""
