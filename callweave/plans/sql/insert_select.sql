SELECT *, NULL::DOUBLE AS response_given
FROM ${project_calls}
WHERE audio_file_name IS NULL OR length(audio_file_name) <= 100
