SELECT message_id, top_reasons, psychological_triggers, trigger_matches FROM message_verdicts__feed_messages
