-- Artist ids grouped by following shared names to the end.
WITH RECURSIVE named AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(translate(artist_name, '"\', ''), ' ')), '') AS name
    FROM songs
    WHERE artist_id IS NOT NULL
), reachable (artist_id, reached) AS (
    SELECT artist_id, artist_id FROM named
    UNION
    SELECT reachable.artist_id, there.artist_id
    FROM reachable JOIN named AS here ON here.artist_id = reached JOIN named AS there ON there.name = here.name
), members AS (SELECT artist_id, min(reached) AS group_id FROM reachable GROUP BY artist_id)
SELECT artist_id, group_id, group_ids, group_names
FROM members JOIN (
    SELECT group_id, count(DISTINCT artist_id) AS group_ids, count(DISTINCT name) AS group_names
    FROM members JOIN named USING (artist_id)
    GROUP BY group_id
) USING (group_id)
