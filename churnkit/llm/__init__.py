"""Preparing text corpora for language models: de-duplication, filtering, mixing, tokens and shards."""
