-- Each distinct play with the next one of its session, and whether that came before half-time.
SELECT sessionid, ts, artist, song, lead(artist) OVER in_order AS next_artist, lead(song) OVER in_order AS next_song,
       CASE WHEN max(duration) > 0
            THEN (lead(epoch_us(ts)) OVER in_order - epoch_us(ts)) / 1e6 < max(duration) / 2 END AS skipped
FROM listen_events
WHERE sessionid IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
GROUP BY sessionid, ts, artist, song
WINDOW in_order AS (PARTITION BY sessionid ORDER BY ts, artist, song)
