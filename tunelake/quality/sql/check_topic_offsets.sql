-- Each partition's range of offsets and the holes in it.
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       coalesce(sum(missing), 0)::BIGINT AS lost_offsets, count(*) FILTER (missing > 0) AS gaps,
       min(timestamp) AS oldest, max(timestamp) AS newest
FROM (
    SELECT *, "offset" - 1 - lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS missing
    FROM topic_messages
)
GROUP BY topic, partition
