WITH periods AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, created_at) AS period_start, count(*) AS n,
        count(*) FILTER (sentiment = 'negative') AS negative
    FROM scored_archive
    WHERE created_at IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT *, sum(n) OVER day_before AS base, sum(negative) OVER day_before AS base_negative,
        base_negative / base AS p
    FROM periods
    WINDOW day_before AS (
        ORDER BY period_start RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT period_start, n, negative, p AS baseline_share, (negative - n * p) / sqrt(n * p * (1 - p)) AS z
FROM compared
WHERE n >= 5 AND base >= 20 AND base_negative NOT IN (0, base)
    AND (negative * base - n * base_negative) * (negative * base - n * base_negative)
        >= 4 * n * base_negative * (base - base_negative)
