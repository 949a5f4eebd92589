WITH d AS (
    SELECT 'web' AS site, hit_id, ingest_ts FROM web_hits
    UNION ALL SELECT 'app', hit_id, ingest_ts FROM app_hits
    UNION ALL SELECT 'partner', hit_id, ingest_ts FROM partner_hits
)
SELECT site, hit_id, count(*) AS deliveries, count(DISTINCT ingest_ts) AS distinct_ingests,
       min(ingest_ts) AS first_ingest, max(ingest_ts) AS last_ingest,
       (epoch_us(max(ingest_ts)) - epoch_us(min(ingest_ts))) / 1000000.0 AS resend_delay_seconds
FROM d GROUP BY site, hit_id HAVING count(*) > 1
