WITH snap AS (
    -- report date as a UTC day number
    SELECT DATE '{as_of}' - DATE '1970-01-01' AS as_of_day
)
SELECT DISTINCT _ridgeline.device.useragent AS useragent
FROM web_hits
WHERE epoch_us("timestamp") >= (SELECT (as_of_day - 20) * 86400000000 FROM snap) AND _ridgeline.device.useragent IS NOT NULL
