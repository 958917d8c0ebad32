-- Each artist and song text, split into escapes and characters whose codes are read as UTF-8 bytes.
WITH texts AS (
    SELECT as_text AS raw_text, count(*) AS occurrences
    FROM ${message_fields}
    WHERE topic IN ('listen_events', 'page_view_events') AND field IN ('artist', 'song') AND as_text IS NOT NULL
    GROUP BY as_text
), coded AS (
    SELECT *, [
        CASE WHEN length(t) = 1 THEN unicode(t)
             WHEN t ~ '\\[0-7]+' THEN t[2:]::INT // 100 * 64 + t[2:]::INT // 10 % 10 * 8 + t[2:]::INT % 10
             WHEN t ~ '\\[xu].+' THEN ('0x' || t[3:])::INT
             WHEN t ~ '\\[xu]' THEN 256
             ELSE [7, 8, 12, 10, 13, 9, 11, 92, 39, 34][strpos('abfnrtv\''"', t[2])] END
        FOR t IN regexp_extract_all(
            raw_text, '(?s)\\([0-7]{1,3}|x[[:xdigit:]]{2}|u[[:xdigit:]]{4}|[xuabfnrtv\\''"])|.'
        )
    ] AS codes
    FROM texts
), decoded AS (
    SELECT *, CASE
        WHEN raw_text = '' THEN ''
        WHEN list_max(codes) < 256 AND (length(raw_text) - length(rtrim(raw_text, '\'))) % 2 = 0
        THEN trim(try(decode(unhex(array_to_string([printf('%02x', code) FOR code IN codes], '')))), '"')
    END AS repair
    FROM coded
)
SELECT raw_text, coalesce(repair, raw_text) AS repaired_text, repair IS NULL AS failed, occurrences FROM decoded
