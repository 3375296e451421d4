WITH gaps AS (
    SELECT lag(received_at) OVER (ORDER BY received_at) AS silent_from, received_at AS silent_until,
        (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS seconds
    FROM (SELECT DISTINCT received_at FROM feed_envelopes)
)
SELECT silent_from, silent_until, seconds, count(line_id) AS recovered
FROM (FROM gaps WHERE seconds > 120)
LEFT JOIN ({{feed_messages}})
    ON created_at > silent_from AND created_at < silent_until AND received_at >= silent_until
GROUP BY ALL
