"""Incremental forms of the audit: a streaming audit and file-by-file merges."""
