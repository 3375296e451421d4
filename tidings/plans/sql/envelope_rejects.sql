SELECT line_id, reason, payload FROM ({{judged_envelopes}}) WHERE reason IS NOT NULL
