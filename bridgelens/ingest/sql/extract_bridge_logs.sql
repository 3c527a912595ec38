-- The bridge's events within the window, taken from the landed pages.
WITH raw_logs AS ${ingest_log_pages}
SELECT * FROM ${filter_event_logs}
