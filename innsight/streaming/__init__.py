"""Structured Streaming jobs that keep invoices, rooms and audits current."""
