"""Structured Streaming jobs that update tables incrementally as pages and rows land.

Rows can arrive months late and must still be counted, so no job uses a watermark. State is
therefore kept small by design: one row per window or wallet, with the rest persisted in tables.
"""
