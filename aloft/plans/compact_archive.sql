-- Distinct archived traces with the UTC date of their least finite time.
SELECT DISTINCT *, CAST(make_timestamp(CAST(floor(list_min([t FOR t IN TimeStamp IF isfinite(t)]) * 1000000) AS BIGINT)) AS DATE) AS trace_date
FROM trace_archive
