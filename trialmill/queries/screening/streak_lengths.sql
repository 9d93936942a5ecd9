SELECT 3 AS streak_length
