SELECT upload_row_id, user_agent FROM ua_list WHERE user_agent IS NOT NULL
