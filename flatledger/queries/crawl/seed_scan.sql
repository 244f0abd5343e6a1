SELECT DISTINCT regexp_replace(line, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS listing_url
FROM start_urls AS lines(line)
WHERE listing_url <> ''
