SELECT 'web' AS site, hit_id AS event_id, _ridgeline.id AS visitor_id, "timestamp" AS ts, eventtype AS event_type,
       _ridgeline.pagedetails.full_url AS page_url, _ridgeline.device.useragent AS useragent,
       _ridgeline.pagedetails.dom_referrer AS referrer, coalesce(_ridgeline.events.events_cartadd, false) AS cart_add_flag
FROM web_hits
UNION ALL
SELECT 'app', hit_id, _ridgeline.id, "timestamp", eventtype, _ridgeline.pagedetails.full_url, _ridgeline.Device.useragent,
       _ridgeline.pagedetails.dom_referrer, coalesce(_ridgeline.events.events_cartadd = 1, false)
FROM app_hits
UNION ALL
SELECT 'partner', hit_id, _ridgeline.id, "timestamp", eventtype, _ridgeline.pagedetails.full_url, _ridgeline.device.useragent,
       _ridgeline.pagedetails.dom_referrer, coalesce(_ridgeline.events.events_cartadd = 'true', false)
FROM partner_hits
