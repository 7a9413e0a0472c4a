"""Corpus preparation for language-model training, built on Spark.

Every module holds one operator: language identification, quality scoring,
web archives with a capture index, approximate and exact vector search, chat
formatting, source mixing, repeated-passage removal, near-duplicate classes,
sequence packing, token counts of prefixes, the audit of quality filters and
vector codes.
"""
