-- Whether each bridger has churned.
SELECT user_address, last_active_month, is_churned FROM ${user_dimension}
