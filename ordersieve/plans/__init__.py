"""Composed plans: the audit preset, ready-to-run jobs and the workspace."""
