SELECT * FROM web_hits WHERE _ridgeline.id IS NOT NULL
