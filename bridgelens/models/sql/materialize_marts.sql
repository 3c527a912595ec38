-- Rows and wallets of every published model.
SELECT
    'stage_deposits' AS model_name, 'staging' AS layer, 'view' AS kind,
    count(*) AS row_count, count(DISTINCT from_address) AS wallets
FROM ${stage_deposits}
UNION ALL SELECT 'stage_transactions', 'staging', 'view', count(*), count(DISTINCT from_address)
FROM ${stage_transactions}
UNION ALL SELECT 'categorize_functions', 'staging', 'view', count(*), count(DISTINCT user_address)
FROM ${categorize_functions}
UNION ALL SELECT 'user_cohorts', 'intermediate', 'view', count(*), count(DISTINCT user_address)
FROM ${user_cohorts}
UNION ALL SELECT 'segment_users', 'intermediate', 'view', count(*), count(DISTINCT user_address)
FROM ${segment_users}
UNION ALL SELECT 'monthly_activity', 'intermediate', 'view', count(*), count(DISTINCT user_address)
FROM ${monthly_activity}
UNION ALL SELECT 'user_dimension', 'marts', 'table', count(*), count(DISTINCT user_address)
FROM ${user_dimension}
UNION ALL SELECT 'cohort_retention', 'marts', 'table', count(*), NULL
FROM ${cohort_retention}
UNION ALL SELECT 'activity_buckets', 'marts', 'table', count(*), NULL
FROM ${activity_buckets}
UNION ALL SELECT 'trading_sessions', 'marts', 'table', count(*), count(DISTINCT user_address)
FROM ${trading_sessions}
