SELECT
    team_code,
    plain_name AS player,
    report_id,
    try_strptime(update_text, '%a, %b %d, %Y')::DATE AS update_date,
    regexp_extract(description, '^[^-]*') AS injury_type,
    substr(description, nullif(strpos(description, '-'), 0) + 1) AS details
FROM injury_reports
JOIN ($name_spellings) ON raw_name = injury_reports.player
WHERE update_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY team_code, plain_name ORDER BY update_date DESC, report_id DESC
) = 1
