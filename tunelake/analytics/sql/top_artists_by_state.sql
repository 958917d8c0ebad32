-- Each state's five most streamed artists in the wide view.
SELECT state, (row_number() OVER (PARTITION BY state ORDER BY streams DESC, artistName))::INT AS position,
       artistName, streams, streams / sum(streams) OVER (PARTITION BY state) AS state_share,
       state_share / (sum(streams) OVER (PARTITION BY artistName) / sum(streams) OVER ()) AS lift
FROM (SELECT state, artistName, count(*) AS streams FROM ${wide_streams} GROUP BY ALL)
QUALIFY position <= 5
