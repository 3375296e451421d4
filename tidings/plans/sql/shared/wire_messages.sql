WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS object
    FROM wire_lines
),
members AS (
    SELECT *, object ->> '$.text' AS text, object ->> '$.created_at' AS sent_at FROM objects
)
SELECT line_id, received_at, object IS NOT NULL AS well_formed, text, {{sent_time}} AS created_at
FROM members
