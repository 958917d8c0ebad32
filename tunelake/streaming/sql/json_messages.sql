-- Every message with its payload as JSON, which is null unless it is one complete UTF-8 object.
-- DuckDB forgives a comma before a closing bracket, which standard JSON doesn't allow.
SELECT * EXCLUDE (text, parsed, trailing_comma),
       if(json_type(parsed) = 'OBJECT' AND NOT trailing_comma, parsed, NULL) AS payload,
       topic IN ('listen_events', 'page_view_events', 'auth_events') AS is_event
FROM (
    SELECT *, try(decode(value)) AS text, TRY_CAST(text AS JSON) AS parsed,
           regexp_matches(regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]') AS trailing_comma
    FROM topic_messages
)
