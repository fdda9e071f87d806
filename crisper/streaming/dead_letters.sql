-- The messages and lines that the feed cannot use.
-- uses: feed_lines
SELECT message_id, line_pos, reason, raw_text FROM feed_lines WHERE reason IS NOT NULL
UNION ALL
SELECT message_id, 0, 'bad_body', body FROM envelopes WHERE NOT usable
