"""Structured Streaming jobs that incrementally update tables as passages, corrections and requests arrive.

Rows can arrive years late, duplicated or out of order, so no job uses a watermark or drops late data. Results
are independent of arrival order, and a restarted job neither loses nor duplicates rows.
"""
