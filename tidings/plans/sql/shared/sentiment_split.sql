count(*) FILTER (sentiment = 'negative') AS negative,
count(*) FILTER (sentiment = 'neutral') AS neutral,
count(*) FILTER (sentiment = 'positive') AS positive
