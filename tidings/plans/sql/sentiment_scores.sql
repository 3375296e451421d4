SELECT post_id, sentiment, {{float_scores}} FROM ({{scored_posts}})
