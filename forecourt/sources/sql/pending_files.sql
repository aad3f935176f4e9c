SELECT manifest_id, period, path, name
FROM {{read_manifest}}
WHERE name IS NOT NULL
  AND name NOT IN (SELECT string_split(path, '/')[-1] FROM landing_listing WHERE path LIKE '%.csv')
