SELECT audiofile,
    '<con>' || replace(conversation, '</con>', '&lt;/con&gt;') || '</con>' AS tagged_text,
    ${summary_head} || tagged_text AS prompt
FROM raw_calls
