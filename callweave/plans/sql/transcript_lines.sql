SELECT conversation, lines,
    coalesce(
        starts_with(lines[1], 'Representative:') AND starts_with(lines[2], 'Customer:')
            AND lines[3] = '',
        false
    ) AS has_header
FROM (
    SELECT conversation,
        [trim(line, E' \t\r') FOR line IN string_split(conversation, E'\n')] AS lines
    FROM (SELECT DISTINCT conversation FROM calls WHERE conversation IS NOT NULL)
)
