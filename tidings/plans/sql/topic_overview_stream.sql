WITH messages AS ({{topic_posts}})
{{minute_overview}}
