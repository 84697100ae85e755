WITH listed AS ($roster_availability)
SELECT effects.* EXCLUDE (season)
FROM ($teammate_absence_effects) AS effects
SEMI JOIN listed AS own ON own.team = effects.team AND own.player = effects.player AND NOT own.is_out
SEMI JOIN listed AS other ON other.team = effects.team AND other.player = teammate AND other.is_out
WHERE season = 2024 AND n_with >= 2 AND n_without >= 2 AND round(gain, 6) > 0
QUALIFY row_number() OVER (
    PARTITION BY effects.team, effects.player ORDER BY round(gain, 6) DESC, teammate) = 1
