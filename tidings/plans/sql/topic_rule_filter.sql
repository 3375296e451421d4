{{topic_posts}}
