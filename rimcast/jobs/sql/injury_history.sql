SELECT
    min(report_id) AS report_id,
    team_code,
    player,
    try_strptime(update_text, '%a, %b %d, %Y')::DATE AS update_date,
    regexp_extract(description, '^[^-]*') AS injury_type,
    substr(description, nullif(strpos(description, '-'), 0) + 1) AS details,
    min(received_at)::DATE AS first_seen,
    max(received_at)::DATE AS last_seen,
    count(*) AS n_captures
FROM injury_reports
GROUP BY team_code, player, update_text, description
