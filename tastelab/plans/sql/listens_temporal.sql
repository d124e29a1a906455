SELECT *, hour(played_at)::INT AS hour, (isodow(played_at) - 1)::INT AS dow FROM plays
