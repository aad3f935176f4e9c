"""Readers for manifests, raw files, CSV folders and stored tables."""
