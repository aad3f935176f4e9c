"""Data-quality rules, their stored outcomes, and audits of the raw rows."""
