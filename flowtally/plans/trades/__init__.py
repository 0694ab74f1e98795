"""Broker trades: windowed totals, positions, lateness and trading patterns."""
