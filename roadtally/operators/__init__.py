"""DataFrame operators: the audit, balanced ordered scans, trips, receipts, purchases,
model calls and notifications."""
