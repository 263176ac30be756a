SELECT DISTINCT reply_id,
    '<question>' || replace(reply, '</question>', '&lt;/question&gt;') || '</question>'
        AS tagged_text,
    ${extraction_head} || tagged_text || ${extraction_tail} AS prompt
FROM model_replies
WHERE task_name = 'dialogue'
