"""Structured Streaming jobs over the invoice and re-adjudication feeds."""
