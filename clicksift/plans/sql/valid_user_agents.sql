SELECT * FROM web_hits
WHERE _ridgeline.device.useragent IS NOT NULL AND trim(_ridgeline.device.useragent, ' ') <> ''
