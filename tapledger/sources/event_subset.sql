SELECT DISTINCT * FROM transactions WHERE event_id = 41
