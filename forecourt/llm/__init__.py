"""Prepare text corpora for training language models: filter, deduplicate, tokenise and pack.

Nothing else in the library depends on this package.
"""
