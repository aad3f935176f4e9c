WITH members AS (
    SELECT manifest_id, member.key AS period, member.value AS entry, member.type AS kind
    FROM (
        SELECT manifest_id, CASE WHEN json_valid(body) THEN body::JSON END AS document
        FROM manifests
    ), json_each(document) AS member
    WHERE json_type(document) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY manifest_id, member.key ORDER BY member.id DESC) = 1
), entries AS (
    SELECT manifest_id, period,
           CASE WHEN json_type(entry, '$.path') = 'VARCHAR' THEN entry ->> '$.path' END AS path,
           CASE WHEN json_type(entry, '$.name') = 'VARCHAR' THEN entry ->> '$.name' END AS name
    FROM members
    WHERE kind = 'OBJECT'
)
SELECT *, string_split(path, '.')[-1] AS file_type, string_split(name, '.')[1] AS batch
FROM entries
