-- The intensity of every wallet-month.
SELECT user_address, activity_month, transaction_count, activity_level FROM ${monthly_activity}
