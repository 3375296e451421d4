list_reduce(
    list_prepend({{lowered_text}}, {{cleaning_patterns}}),
    lambda so_far, pattern: regexp_replace(so_far, pattern, ' ', 'g')
)
