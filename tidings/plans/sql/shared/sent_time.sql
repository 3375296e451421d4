CASE WHEN regexp_full_match(sent_at, '\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
    THEN TRY_CAST(sent_at AS TIMESTAMPTZ)
END
