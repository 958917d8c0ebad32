-- Listening by browser, system and device.
WITH parsed AS (
    SELECT userid, useragent, unnest(regexp_extract(
        trim(useragent, ' "'), '^([A-Za-z]+)/\d+\.\d+ \(([A-Za-z]+) [\d.]+; ([A-Za-z]+)\)', ['b', 'o', 'd']
    ))
    FROM listen_events
)
SELECT if(b <> '', lower(b), 'NA') AS browser, if(o <> '', lower(o), 'NA') AS os,
       if(d <> '', lower(d), 'NA') AS device, count(*) AS plays,
       count(DISTINCT nullif(userid, 0)) AS listeners, count(DISTINCT useragent) AS agents
FROM parsed
GROUP BY ALL
