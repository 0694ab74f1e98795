"""Loyalty programme pipelines: points, balances, households and cardholder models."""
