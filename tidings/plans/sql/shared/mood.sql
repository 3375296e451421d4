count(*) AS posts, {{sentiment_split}}, avg(compound) AS mean_compound
