SELECT *, (sum(forwarded) OVER (ORDER BY minute_start))::BIGINT AS forwarded_total
FROM (
    SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS received,
        count(*) - count(reason) AS forwarded, count(reason) AS rejected
    FROM ({{judged_envelopes}})
    GROUP BY ALL
)
