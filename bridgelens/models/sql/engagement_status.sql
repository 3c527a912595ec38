-- Each bridger's place in the lifecycle.
SELECT user_address, user_segment, active_months, engagement_status FROM ${user_dimension}
