SELECT
    roster_id,
    rosters.player,
    team,
    update_date,
    injury_type,
    coalesce(starts_with(injury_type, 'Out'), false) AS is_out
FROM rosters
LEFT JOIN ($stream_injury_status) AS latest ON team_code = team AND latest.player = rosters.player
