"""The trip feed as a stream: exact deduplication, running reports and streaming cleaning."""
