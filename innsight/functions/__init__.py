"""Shared column expressions, interval joins and SQL function registration."""
