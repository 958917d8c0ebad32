-- The declared JSON fields of each event topic, with their types.
WITH groups (topics, kind, fields) AS (VALUES
    (['listen', 'page_view', 'auth'], 'long', ['ts', 'registration']),
    (['listen', 'page_view', 'auth'], 'int', ['itemInSession', 'zip']),
    (['listen', 'page_view', 'auth'], 'double', ['lon', 'lat']),
    (['listen', 'page_view', 'auth'], 'string', ['level', 'city', 'state', 'userAgent']),
    (['listen', 'page_view', 'auth'], 'string', ['lastName', 'firstName', 'gender']),
    (['listen', 'page_view'], 'string', ['auth', 'artist', 'song']),
    (['listen', 'page_view'], 'double', ['duration']),
    (['page_view', 'auth'], 'int', ['userId', 'sessionId']),
    (['listen'], 'long', ['userId']),
    (['listen'], 'int', ['sessionid']),
    (['page_view'], 'int', ['status']),
    (['page_view'], 'string', ['page', 'method']),
    (['auth'], 'boolean', ['success'])
)
SELECT prefix || '_events' AS topic, unnest(fields) AS field, kind
FROM (SELECT *, unnest(topics) AS prefix FROM groups)
