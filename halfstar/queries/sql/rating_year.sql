SELECT *, year(make_timestamp(ts * 1000000))::INT AS year FROM ratings
