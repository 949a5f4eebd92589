WITH snap AS (
    -- report date as a UTC day number
    SELECT DATE '{as_of}' - DATE '1970-01-01' AS as_of_day
),
uas AS (
    SELECT _ridgeline.device.useragent AS useragent, 0 AS source_index FROM web_hits WHERE epoch_us("timestamp") >= (SELECT (as_of_day - 20) * 86400000000 FROM snap)
    UNION ALL
    SELECT _ridgeline.Device.useragent, 1 FROM app_hits WHERE epoch_us("timestamp") >= (SELECT (as_of_day - 20) * 86400000000 FROM snap)
    UNION ALL
    SELECT _ridgeline.device.useragent, 2 FROM partner_hits WHERE epoch_us("timestamp") >= (SELECT (as_of_day - 20) * 86400000000 FROM snap)
),
reg_keys AS (
    SELECT DISTINCT lower(replace(trim(_ridgeline.BOT.user_agent, ' '), 'İ', 'i' || chr(775))) AS ua_key
    FROM bot_registry
    WHERE _ridgeline.BOT.user_agent IS NOT NULL AND trim(_ridgeline.BOT.user_agent, ' ') <> ''
),
keyed AS (
    SELECT lower(replace(trim(useragent, ' '), 'İ', 'i' || chr(775))) AS ua_key, useragent, source_index
    FROM uas WHERE useragent IS NOT NULL AND trim(useragent, ' ') <> ''
),
first AS (
    SELECT ua_key, min(source_index) AS source_index FROM keyed GROUP BY ua_key
)
SELECT k.ua_key, min(k.useragent) AS useragent, CAST(f.source_index AS INTEGER) AS source_index
FROM keyed k JOIN first f ON k.ua_key = f.ua_key AND k.source_index = f.source_index
WHERE k.ua_key NOT IN (SELECT ua_key FROM reg_keys)
GROUP BY k.ua_key, f.source_index
