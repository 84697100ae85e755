$team_impact
