FROM call_changes
WHERE change_kind IN ('upsert', 'delete') AND length(audiofile) <= 100
QUALIFY row_number() OVER (PARTITION BY audiofile ORDER BY changed_at DESC, change_id DESC) = 1
