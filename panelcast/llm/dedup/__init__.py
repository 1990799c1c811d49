"""Corpus deduplication: removal of near-duplicate documents and repeated spans."""
