-- The default tiers: each holds the totals above one bound and up to the next.
SELECT user_tier, above::DECIMAL(38, 18) AS above, up_to::DECIMAL(38, 18) AS up_to
FROM (VALUES
    ('Mega Whale (>100 ETH)', '100', '9e19'),
    ('Whale (10-100 ETH)', '10', '100'),
    ('Mid-tier (1-10 ETH)', '1', '10'),
    ('Retail (0.1-1 ETH)', '0.1', '1'),
    ('Micro (<0.1 ETH)', '-9e19', '0.1')
) AS tiers (user_tier, above, up_to)
