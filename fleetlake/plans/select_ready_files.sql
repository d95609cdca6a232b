-- Landed account files with a complete name, at least an hour old at 2025-11-20 00:00 UTC.
SELECT path, timezone('UTC', modification_time) AS modification_time, length
FROM spool_files
WHERE regexp_full_match(regexp_extract(path, '[^/]*$'), 'accounts-[0-9]{8}-[0-9]{6}-[0-9]+\.(csv|json)')
  AND modification_time <= TIMESTAMPTZ '2025-11-19 23:00:00+00'
