-- DuckDB drops the dot of a capital dotted I, which Unicode's default rules keep.
lower(replace(text, chr(304), 'i' || chr(775)))
