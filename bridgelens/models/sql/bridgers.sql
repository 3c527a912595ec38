-- Each bridger with its segment and tier.
SELECT cohorts.*, if(total_bridged_eth > 10, 'Whale', 'Retail') AS user_segment, user_tier
FROM ${user_cohorts} AS cohorts
JOIN ${volume_tiers} ON total_bridged_eth > above AND total_bridged_eth <= up_to
