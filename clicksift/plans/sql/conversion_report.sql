WITH reg AS (
    SELECT lower(replace(trim(_ridgeline.BOT.user_agent, ' '), 'İ', 'i' || chr(775))) AS ua_key, min(uploaded_at) AS registered_at
    FROM bot_registry WHERE trim(_ridgeline.BOT.user_agent, ' ') <> '' GROUP BY 1
),
hits AS (
    SELECT 'web' AS site, hit_id AS event_id, _ridgeline.id AS visitor_id, "timestamp" AS ts, eventtype AS event_type,
           _ridgeline.pagedetails.full_url AS page_url, _ridgeline.device.useragent AS useragent,
           _ridgeline.pagedetails.dom_referrer AS referrer, coalesce(_ridgeline.events.events_cartadd, false) AS cart_add_flag, ingest_ts
    FROM web_hits
    UNION ALL
    SELECT 'app', hit_id, _ridgeline.id, "timestamp", eventtype, _ridgeline.pagedetails.full_url, _ridgeline.Device.useragent,
           _ridgeline.pagedetails.dom_referrer, coalesce(_ridgeline.events.events_cartadd = 1, false), ingest_ts
    FROM app_hits
    UNION ALL
    SELECT 'partner', hit_id, _ridgeline.id, "timestamp", eventtype, _ridgeline.pagedetails.full_url, _ridgeline.device.useragent,
           _ridgeline.pagedetails.dom_referrer, coalesce(_ridgeline.events.events_cartadd = 'true', false), ingest_ts
    FROM partner_hits
),
keyed AS (
    SELECT *, lower(replace(trim(useragent, ' '), 'İ', 'i' || chr(775))) AS ua_key,
           DATE '1970-01-01' + CAST(epoch_us(ts) // 86400000000 AS INTEGER) AS day
    FROM hits
),
single AS (
    SELECT DISTINCT site, event_id, visitor_id, ts, event_type, page_url, useragent, referrer, cart_add_flag, ua_key
    FROM keyed WHERE visitor_id IS NOT NULL
),
both_kinds AS (
    SELECT 'all' AS traffic, * FROM single
    UNION ALL SELECT 'clean', * FROM single WHERE ua_key IS NULL OR ua_key NOT IN (SELECT ua_key FROM reg)
),
gaps AS (
    SELECT *, epoch_us(ts) // 1000000 - lag(epoch_us(ts) // 1000000) OVER w AS gap
    FROM both_kinds WINDOW w AS (PARTITION BY traffic, site, visitor_id ORDER BY ts, event_id)
),
numbered AS (
    SELECT *, sum(CASE WHEN gap <= 1800 THEN 0 ELSE 1 END) OVER (
        PARTITION BY traffic, site, visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS n
    FROM gaps
),
sessions AS (
    SELECT traffic, site, visitor_id, n, count(*) AS hits, min(ts) AS starts, bool_or(cart_add_flag) AS cart,
           coalesce(bool_or(event_type = 'purchase'), false) AS bought
    FROM numbered GROUP BY traffic, site, visitor_id, n
)
SELECT site, DATE '1970-01-01' + CAST(epoch_us(starts) // 86400000000 AS INTEGER) AS day, traffic, count(*) AS sessions,
       avg(hits) AS hits_per_session, avg((hits = 1)::INT) AS bounce_rate, avg(cart::INT) AS cart_rate, avg(bought::INT) AS purchase_rate
FROM sessions GROUP BY ALL
