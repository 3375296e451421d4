WITH messages AS ({{distinct_posts}})
{{minute_counts}}
