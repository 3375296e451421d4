WITH latest AS (
    SELECT author_id, location FROM author_profiles
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY seen_at DESC, profile_id DESC) = 1
),
parts AS (
    SELECT DISTINCT author_id, trim(lower(replace(part, 'İ', 'i̇')), ' ') AS name
    FROM (SELECT author_id, unnest(string_split(location, ',')) AS part FROM latest)
),
names AS (
    SELECT DISTINCT country_code, trim(lower(replace(spelling, 'İ', 'i̇')), ' ') AS name
    FROM (SELECT country_code, unnest([full_name, country]) AS spelling FROM places)
    WHERE country_code IS NOT NULL
),
winners AS (
    SELECT author_id, country_code FROM parts JOIN names USING (name)
    WHERE name <> ''
    GROUP BY author_id, country_code
    QUALIFY rank() OVER (PARTITION BY author_id ORDER BY count(*) DESC) = 1
)
SELECT author_id, location,
    CASE WHEN count(country_code) = 1 THEN min(country_code) END AS country_code,
    CASE count(country_code) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END AS status
FROM latest LEFT JOIN winners USING (author_id)
GROUP BY author_id, location
