"""Structured Streaming ingest of logs, receipts and upload notifications."""
