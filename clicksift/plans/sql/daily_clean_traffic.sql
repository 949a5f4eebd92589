WITH reg_keys AS (
    SELECT DISTINCT lower(replace(trim(_ridgeline.BOT.user_agent, ' '), 'İ', 'i' || chr(775))) AS ua_key
    FROM bot_registry
    WHERE _ridgeline.BOT.user_agent IS NOT NULL AND trim(_ridgeline.BOT.user_agent, ' ') <> ''
),
all_hits AS (
    SELECT 'web' AS site, "timestamp" AS ts, _ridgeline.id AS visitor_id, _ridgeline.device.useragent AS useragent FROM web_hits
    UNION ALL SELECT 'app', "timestamp", _ridgeline.id, _ridgeline.Device.useragent FROM app_hits
    UNION ALL SELECT 'partner', "timestamp", _ridgeline.id, _ridgeline.device.useragent FROM partner_hits
),
marked AS (
    SELECT site, DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day, visitor_id,
           lower(replace(trim(useragent, ' '), 'İ', 'i' || chr(775))) IN (SELECT ua_key FROM reg_keys) IS TRUE AS bot
    FROM all_hits
)
SELECT site, day, count(*) AS hits, count(*) FILTER (WHERE bot) AS bot_hits,
       count(*) FILTER (WHERE NOT bot) AS clean_hits,
       count(DISTINCT visitor_id) FILTER (WHERE NOT bot) AS clean_visitors,
       (count(*) FILTER (WHERE bot)) / count(*)::DOUBLE AS bot_share
FROM marked GROUP BY site, day
