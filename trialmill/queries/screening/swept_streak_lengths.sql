SELECT unnest([2, 3, 5]) AS streak_length
