WITH $tables
SELECT user_id, item_id, rating, ts FROM train SEMI JOIN score_requests USING (user_id)
