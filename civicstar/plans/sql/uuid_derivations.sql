-- Version digit and version-7 time of UUID texts built from transaction ids.
WITH p AS (SELECT DISTINCT sub_id, ingest_timestamp FROM individual_contribution WHERE sub_id IS NOT NULL),
u AS (SELECT lpad(lower(hex(epoch_ms(ingest_timestamp))), 12, '0')
             || CASE WHEN right(sub_id, 1) IN ('0', '2', '4', '6', '8') THEN '7' ELSE '4' END
             || substr(md5(sub_id), 13, 19) AS h FROM p),
t AS (SELECT DISTINCT substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) AS uuid, h FROM u)
SELECT uuid, CAST(CASE substr(h, 13, 1) WHEN '7' THEN 7 ELSE 4 END AS INTEGER) AS uuid_version,
       CASE WHEN substr(h, 13, 1) = '7' THEN CAST(make_timestamp(CAST(('0x' || substr(h, 1, 12)) AS BIGINT) * 1000) AS TIMESTAMP) END AS uuid_timestamp
FROM t
