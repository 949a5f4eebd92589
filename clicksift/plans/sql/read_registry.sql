SELECT record_id, _ridgeline, uploaded_at FROM bot_registry
