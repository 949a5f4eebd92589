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
)
SELECT lower(replace(trim(useragent, ' '), 'İ', 'i' || chr(775))) AS ua_key, min(useragent) AS useragent
FROM uas
WHERE useragent IS NOT NULL AND trim(useragent, ' ') <> ''
GROUP BY 1
