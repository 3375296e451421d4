regexp_extract_all(text, '#[A-Za-z0-9_]+')
