-- Every deposit inside the window with its session.
SELECT tx_hash, log_index, user_address, value_eth, hour_utc, trading_session
FROM ${window_deposits}
JOIN ${session_hours} ON hour_utc = hour(block_time)
