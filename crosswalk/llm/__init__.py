"""Preparing text corpora for training: language, duplicates, benchmark leaks, tokens, shards, packing, secrets."""
