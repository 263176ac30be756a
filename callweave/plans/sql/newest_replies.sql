SELECT audiofile, task_name, max(reply_id) AS reply_id, arg_max(reply, reply_id) AS reply
FROM model_replies
WHERE audiofile IS NOT NULL AND reply IS NOT NULL
GROUP BY audiofile, task_name
