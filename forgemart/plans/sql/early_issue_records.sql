SELECT * FROM issue_records WHERE loaded_at < TIMESTAMPTZ '2025-03-16 00:00:00+00'
