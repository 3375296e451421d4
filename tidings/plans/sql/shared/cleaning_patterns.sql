[
    'RT @\w*:', '@[A-Za-z0-9_]+', '#[A-Za-z0-9_]+', 'https?://[A-Za-z0-9./]*',
    '[^A-Za-z0-9 ]', '\s+[A-Za-z]\s+', '  +'
]
