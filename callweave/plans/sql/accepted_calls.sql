FROM raw_calls WHERE audiofile IS NULL OR length(audiofile) <= 100
