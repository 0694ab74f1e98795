"""Streaming and batch Spark jobs for invoices, trades, share prices and text."""
