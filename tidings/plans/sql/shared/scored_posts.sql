WITH messages AS ({{distinct_posts}}) SELECT * FROM ({{scored_messages}})
