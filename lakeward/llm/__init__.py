"""Corpus preparation for language-model training: filtering, de-duplication, scoring, tokenizing, packing, sharding."""
