-- Everything that the leader of each cohort has sent.
SELECT from_address AS user_address, network, tx_hash, log_index, block_number, block_time,
    to_address, value_eth, is_error, function_name
FROM ${conform_schema}
WHERE from_address IN (SELECT user_address FROM ${segment_users} WHERE volume_rank_in_cohort = 1)
