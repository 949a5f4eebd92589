WITH reg_keys AS (
    SELECT DISTINCT lower(replace(trim(_ridgeline.BOT.user_agent, ' '), 'İ', 'i' || chr(775))) AS ua_key
    FROM bot_registry
    WHERE _ridgeline.BOT.user_agent IS NOT NULL AND trim(_ridgeline.BOT.user_agent, ' ') <> ''
)
SELECT web_hits.* FROM web_hits
WHERE _ridgeline.device.useragent IS NULL
   OR lower(replace(trim(_ridgeline.device.useragent, ' '), 'İ', 'i' || chr(775))) NOT IN (SELECT ua_key FROM reg_keys)
