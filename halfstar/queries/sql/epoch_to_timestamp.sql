SELECT *, make_timestamp(ts * 1000000) AS rated_at FROM ratings
