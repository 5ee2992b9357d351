"""Structured Streaming jobs over the transaction and email-update feeds."""
