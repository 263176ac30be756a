WITH calls AS (FROM raw_calls)
SELECT audiofile, turn_no, label, speaker_role, utterance
FROM calls JOIN ${transcript_turns} USING (conversation)
