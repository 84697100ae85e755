$feed_game_log
