-- Each session once, with its outcome as flags.
-- uses: normalize_sessions
SELECT DISTINCT *,
       status = 'COMPLETED' AS successful,
       status = 'NO_DATA_FOUND' AS no_data,
       status IN ('COMPLETED', 'NO_DATA_FOUND') AS finished,
       status IN ('FAILED', 'ABORTED') AS failed
FROM normalize_sessions
