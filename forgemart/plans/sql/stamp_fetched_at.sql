SELECT * EXCLUDE (loaded_at), loaded_at AS fetched_at FROM commit_records
