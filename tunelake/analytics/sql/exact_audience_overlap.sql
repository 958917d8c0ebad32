-- The overlaps that MinHash estimates, for all artists with five listeners whose overlap reaches a tenth.
WITH fans AS (
    SELECT *, count(*) OVER (PARTITION BY artist) AS listeners
    FROM (SELECT DISTINCT artist, userid FROM listen_events WHERE userid <> 0 AND artist IS NOT NULL)
    QUALIFY listeners >= 5
)
SELECT a.artist AS artist_a, b.artist AS artist_b, a.listeners AS listeners_a, b.listeners AS listeners_b,
       count(*) / (a.listeners + b.listeners - count(*)) AS overlap
FROM fans AS a JOIN fans AS b USING (userid)
WHERE a.artist < b.artist
GROUP BY a.artist, b.artist, a.listeners, b.listeners
HAVING overlap >= 0.1
