"""Ingestion of block explorer records into typed deposits and transactions."""
