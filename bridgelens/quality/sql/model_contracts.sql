-- Every column test and invariant of the models, whose rows are read as JSON.
WITH tested (model_name, key, filled, labelled) AS (VALUES
    ('stage_deposits', ['unique_message_hash'],
        ['transaction_hash', 'unique_message_hash', 'from_address', 'value_eth', 'block_timestamp'],
        []),
    ('stage_transactions', ['transaction_hash'],
        ['transaction_hash', 'from_address', 'block_timestamp'], []),
    ('user_cohorts', ['user_address'], ['user_address', 'cohort_month', 'total_bridged_eth'], []),
    ('segment_users', ['user_address'],
        ['user_address', 'user_segment', 'user_tier'], ['user_segment']),
    ('monthly_activity', ['user_address', 'activity_month'],
        ['user_address', 'activity_month', 'transaction_count'], ['activity_level']),
    ('user_dimension', ['user_address'],
        ['user_address', 'cohort_month', 'is_churned'], ['user_segment', 'engagement_status']),
    ('cohort_retention', ['cohort_month', 'user_segment', 'months_since_bridge'],
        ['cohort_month', 'user_segment', 'months_since_bridge', 'cohort_size', 'active_users',
            'retention_rate'], []),
    ('trading_sessions', ['user_address'],
        ['user_address', 'dominant_session', 'total_tx_count'], ['dominant_session'])
),
known (column_name, labels) AS (VALUES
    ('user_segment', ['Whale', 'Retail']),
    ('activity_level', ['Power User', 'Active', 'Casual', 'Minimal']),
    ('engagement_status', ['High Value Retained (3+ months, Whale)', 'Retained (3+ months)',
        'Engaged (1-2 months)', 'Bridge Only (0 months)']),
    ('dominant_session', ['asian', 'european', 'american', 'off_hours'])
),
model_rows (model_name, doc) AS (
    SELECT 'stage_deposits', to_json(m) FROM ${stage_deposits} AS m
    UNION ALL SELECT 'stage_transactions', to_json(m) FROM ${stage_transactions} AS m
    UNION ALL SELECT 'user_cohorts', to_json(m) FROM ${user_cohorts} AS m
    UNION ALL SELECT 'segment_users', to_json(m) FROM ${segment_users} AS m
    UNION ALL SELECT 'monthly_activity', to_json(m) FROM ${monthly_activity} AS m
    UNION ALL SELECT 'user_dimension', to_json(m) FROM ${user_dimension} AS m
    UNION ALL SELECT 'cohort_retention', to_json(m) FROM ${cohort_retention} AS m
    UNION ALL SELECT 'trading_sessions', to_json(m) FROM ${trading_sessions} AS m
),
counted (model_name, test_name, column_name, violations) AS (
    SELECT model_name, 'not_null', column_name, count(doc) - count(doc ->> column_name)
    FROM (SELECT model_name, unnest(filled) AS column_name FROM tested)
    LEFT JOIN model_rows USING (model_name)
    GROUP BY model_name, column_name
    UNION ALL
    SELECT model_name, 'accepted_values', column_name,
        count(DISTINCT doc ->> column_name) FILTER (NOT list_contains(labels, doc ->> column_name))
    FROM (SELECT model_name, unnest(labelled) AS column_name FROM tested)
    JOIN known USING (column_name)
    LEFT JOIN model_rows USING (model_name)
    GROUP BY model_name, column_name
    UNION ALL
    SELECT model_name, 'unique', '*', count(*) FILTER (n > 1 AND list_count(parts) = len(parts))
    FROM (
        SELECT model_name, list_transform(key, lambda part: doc ->> part) AS parts, count(*) AS n
        FROM tested LEFT JOIN model_rows USING (model_name)
        GROUP BY ALL
    )
    GROUP BY model_name
    UNION ALL SELECT 'cohort_retention', check_name, '*', violations FROM ${check_retention}
    UNION ALL SELECT 'segment_users', check_name, '*', violations FROM ${check_whale_threshold}
)
SELECT *, violations = 0 AS passed FROM counted
