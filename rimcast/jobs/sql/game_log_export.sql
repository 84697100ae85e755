SELECT row_id, coalesce(COLUMNS(* EXCLUDE (row_id))::VARCHAR, '') FROM player_games
