SELECT
    regexp_extract(path, '[^/\\]*\z') AS file_name,
    page_id,
    strlen(html) AS html_bytes,
    if(fetched_at < TIMESTAMP '2024-03-01', 1, 2) AS landed_run
FROM game_pages
WHERE html <> ''
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY fetched_at, page_id) = 1
