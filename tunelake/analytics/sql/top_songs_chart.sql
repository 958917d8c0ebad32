-- The hundred most streamed songs of the wide view.
SELECT (row_number() OVER (ORDER BY count(*) DESC, artistName, songName))::INT AS position, artistName, songName,
       count(*) AS streams, count(DISTINCT nullif(userId, 0)) AS listeners,
       count(*) FILTER (level = 'paid') / count(*) AS paid_share
FROM ${wide_streams}
GROUP BY artistName, songName
QUALIFY position <= 100
