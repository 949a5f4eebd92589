WITH vals AS (
    SELECT DISTINCT 'web' AS site, CAST(_ridgeline.events.events_cartadd AS VARCHAR) AS value, 'boolean' AS type FROM web_hits
    UNION ALL
    SELECT DISTINCT 'app', CAST(_ridgeline.events.events_cartadd AS VARCHAR), 'int' FROM app_hits
    UNION ALL
    SELECT DISTINCT 'partner', CAST(_ridgeline.events.events_cartadd AS VARCHAR), 'string' FROM partner_hits
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY value ASC NULLS FIRST) AS rn FROM vals
)
SELECT site, value, type FROM ranked WHERE rn <= 10
