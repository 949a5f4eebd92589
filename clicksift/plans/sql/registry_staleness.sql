WITH snap AS (
    -- report date as a UTC day number
    SELECT DATE '{as_of}' - DATE '1970-01-01' AS as_of_day
),
all_hits AS (
    SELECT "timestamp" AS ts, _ridgeline.device.useragent AS useragent FROM web_hits
    UNION ALL SELECT "timestamp", _ridgeline.Device.useragent FROM app_hits
    UNION ALL SELECT "timestamp", _ridgeline.device.useragent FROM partner_hits
),
last_seen AS (
    SELECT lower(replace(trim(useragent, ' '), 'İ', 'i' || chr(775))) AS ua_key, max(ts) AS last_seen
    FROM all_hits WHERE useragent IS NOT NULL GROUP BY 1
),
records AS (
    SELECT record_id, _ridgeline.BOT.user_agent AS user_agent, uploaded_at,
           lower(replace(trim(_ridgeline.BOT.user_agent, ' '), 'İ', 'i' || chr(775))) AS ua_key
    FROM bot_registry
)
SELECT r.record_id, r.user_agent, r.uploaded_at, l.last_seen
FROM records r LEFT JOIN last_seen l ON r.ua_key = l.ua_key
WHERE r.ua_key IS NOT NULL AND r.ua_key <> ''
  AND (l.last_seen IS NULL OR epoch_us(l.last_seen) < (SELECT (as_of_day - 20) * 86400000000 FROM snap))
