-- The league table of every cohort.
SELECT cohort_month, volume_rank_in_cohort, user_address, total_bridged_eth FROM ${segment_users}
