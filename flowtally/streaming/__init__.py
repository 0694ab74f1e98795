"""Utilities to start, supervise and monitor streaming queries, and their output tables."""
