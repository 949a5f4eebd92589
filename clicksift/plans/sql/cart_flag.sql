SELECT 'web' AS site, hit_id, coalesce(_ridgeline.events.events_cartadd, false) AS cart_add_flag FROM web_hits
UNION ALL
SELECT 'app', hit_id, coalesce(_ridgeline.events.events_cartadd = 1, false) FROM app_hits
UNION ALL
SELECT 'partner', hit_id, coalesce(_ridgeline.events.events_cartadd = 'true', false) FROM partner_hits
