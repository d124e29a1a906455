catalog AS (
    SELECT * EXCLUDE (line_no) FROM tracks WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
)

known_artists AS (
    SELECT * EXCLUDE (line_no) FROM artists WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY line_no) = 1
)

known_audio AS (
    SELECT * EXCLUDE (line_no) FROM audio_features WHERE track_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY line_no) = 1
)

items AS (
    SELECT t.*, string_split(artist_ids, ',')[1] AS primary_artist_id, artist_id AS artist_artist_id,
           artist_name AS artist_artist_name, genres AS artist_genres, followers AS artist_followers,
           popularity_artist AS artist_popularity_artist
    FROM catalog t LEFT JOIN known_artists ON artist_id = string_split(artist_ids, ',')[1]
)

utc_listens AS (
    SELECT user_id, make_timestamp(epoch_us(played_at)) AS played_at, track_id, artist_ids, context_type
    FROM listens
)

plays AS (SELECT DISTINCT * FROM utc_listens)

pairs AS (
    SELECT user_id, track_id, count(*) AS n, count(played_at) AS timed
    FROM plays WHERE track_id IS NOT NULL GROUP BY ALL
)

labeled AS (
    SELECT items.*, coalesce(n, 0) AS playcount, (playcount >= 2)::INT AS preferred
    FROM items LEFT JOIN (SELECT track_id, count(*) AS n FROM plays GROUP BY ALL) USING (track_id)
)

behaviour AS (
    SELECT user_id, track_id, count(*) AS listen_count, avg(hour(played_at)) AS avg_hour,
           avg(isodow(played_at) - 1) AS avg_day, (count(*) > 1)::INT AS preference
    FROM utc_listens WHERE track_id IS NOT NULL GROUP BY ALL
)

interactions AS (
    SELECT behaviour.*, t.* EXCLUDE (track_id), artist_id, followers, popularity_artist
    FROM behaviour
    LEFT JOIN (
        SELECT track_id, duration_ms, popularity, explicit::INT AS explicit,
               CASE WHEN regexp_full_match(album_release_date, '\d{4}(-\d\d){0,2}')
                    THEN nullif(year(try_cast(left(album_release_date || '-01-01', 10) AS DATE)), 0)::INT
               END AS release_year,
               trim(string_split(artist_ids, ',')[1], '[]"'' ') AS primary_artist_id
        FROM catalog
    ) t USING (track_id)
    LEFT JOIN known_artists ON artist_id = primary_artist_id
)

users AS (
    SELECT doc ->> 'id' AS user_id, doc ->> 'display_name' AS display_name, doc ->> 'country' AS country,
           doc ->> 'product' AS product
    FROM (SELECT response_id, fetched_at, try_cast(body AS JSON) AS doc FROM profile_pages)
    WHERE (doc ->> 'id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doc ->> 'id' ORDER BY fetched_at DESC, response_id DESC) = 1
)

details AS (
    SELECT entity, response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS rec
    FROM (SELECT *, json_extract(try_cast(body AS JSON) -> entity, '$[*]') AS elements FROM detail_batches)
)

fetched_tracks AS (
    SELECT response_id, fetched_at, position, rec ->> 'id' AS track_id, rec ->> 'name' AS track_name,
           rec ->> '$.album.id' AS album_id, rec ->> '$.album.name' AS album_name,
           rec ->> '$.album.release_date' AS album_release_date,
           coalesce(array_to_string([x FOR x IN (rec ->> '$.artists[*].id') IF x <> ''], ','), '') AS artist_ids,
           coalesce(array_to_string([x FOR x IN (rec ->> '$.artists[*].name') IF x <> ''], ','), '') AS artist_names,
           (rec ->> 'duration_ms')::BIGINT AS duration_ms, (rec ->> 'popularity')::BIGINT AS popularity,
           (rec ->> 'explicit')::BOOLEAN AS explicit
    FROM details WHERE entity = 'tracks' AND (rec ->> 'id') IS NOT NULL
)

first_fetched_tracks AS (
    SELECT * EXCLUDE (response_id, fetched_at, position) FROM fetched_tracks
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY response_id, position) = 1
)

fetched_artists AS (
    SELECT response_id, fetched_at, position, rec ->> 'id' AS artist_id, rec ->> 'name' AS artist_name,
           coalesce(array_to_string(rec ->> '$.genres[*]', ','), '') AS genres,
           (rec ->> '$.followers.total')::BIGINT AS followers, (rec ->> 'popularity')::BIGINT AS popularity_artist
    FROM details WHERE entity = 'artists' AND (rec ->> 'id') IS NOT NULL
)

first_fetched_artists AS (
    SELECT * EXCLUDE (response_id, fetched_at, position) FROM fetched_artists
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY response_id, position) = 1
)

fetched_audio AS (
    SELECT response_id, position, rec ->> 'id' AS track_id,
           unnest(from_json(rec, '{
               "danceability": "DOUBLE", "energy": "DOUBLE", "acousticness": "DOUBLE",
               "instrumentalness": "DOUBLE", "liveness": "DOUBLE", "speechiness": "DOUBLE", "valence": "DOUBLE",
               "tempo": "DOUBLE", "loudness": "DOUBLE", "mode": "INT", "key": "INT", "time_signature": "INT"
           }'))
    FROM details WHERE entity = 'audio_features' AND (rec ->> 'id') IS NOT NULL
)

reported AS (
    SELECT response_id, fetched_at, position, user_id,
           make_timestamp(epoch_us(try_cast(
               regexp_replace(rec ->> 'played_at', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ
           ))) AS played_at,
           rec ->> '$.track.id' AS track_id,
           coalesce(array_to_string([x FOR x IN (rec ->> '$.track.artists[*].id') IF x <> ''], ','), '')
               AS artist_ids,
           rec ->> '$.context.type' AS context_type
    FROM (
        SELECT *, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS rec
        FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) -> '$.items[*]' AS elements FROM recent_pages)
    )
    WHERE json_type(rec) = 'OBJECT'
)

merged_plays AS (
    SELECT user_id, played_at, track_id, nullif(artist_ids, '') AS artist_ids, context_type, min(polled) AS is_new
    FROM (SELECT *, false AS polled FROM utc_listens UNION ALL BY NAME SELECT *, true AS polled FROM reported)
    GROUP BY ALL
)

top_ranked AS (
    SELECT response_id, user_id, entity, rank, rec ->> 'id' AS id, rec ->> 'name' AS name
    FROM (
        SELECT *, (page_offset + generate_subscripts(elements, 1))::INT AS rank, unnest(elements) AS rec
        FROM (SELECT * EXCLUDE (body), try_cast(body AS JSON) -> '$.items[*]' AS elements FROM top_pages)
    )
    WHERE time_range = 'medium_term' AND rank BETWEEN 101 AND 150 AND (rec ->> 'id') IS NOT NULL
)

listings AS (
    SELECT response_id, position, user_id, rec ->> 'id' AS playlist_id, rec ->> 'name' AS playlist_name,
           (rec ->> '$.tracks.total')::BIGINT AS track_total
    FROM (
        SELECT response_id, user_id, generate_subscripts(elements, 1) AS position, unnest(elements) AS rec
        FROM (SELECT *, try_cast(body AS JSON) -> '$.items[*]' AS elements FROM playlist_pages)
        WHERE entity = 'playlists'
    )
    WHERE (rec ->> 'id') IS NOT NULL
)

playlists AS (
    SELECT playlist_id, playlist_name, track_total FROM listings
    QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY response_id, position) = 1
)

entry_pages AS (
    SELECT playlist_id, page_no, doc -> '$.items[*]' AS elements, doc ->> 'next' AS next_page
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM playlist_pages)
    WHERE entity = 'entries' AND playlist_id IS NOT NULL AND json_type(doc, 'items') = 'ARRAY'
    QUALIFY row_number() OVER (PARTITION BY playlist_id, page_no ORDER BY response_id) = 1
)

entries AS (
    SELECT playlist_id, page_no, position, rec ->> '$.track.id' AS track_id, rec ->> '$.track.name' AS track_name,
           rec ->> '$.track.artists[0].name' AS artist
    FROM (SELECT *, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS rec FROM entry_pages)
)

playlist_numbers AS (
    SELECT row_no, playlist, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (
        SELECT row_number() OVER () AS row_no, playlist, COLUMNS(* EXCLUDE (id, name, artist, playlist))::DOUBLE
        FROM playlist_tracks
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (row_no, playlist))))
)

plotted AS (
    SELECT * FROM playlist_numbers WHERE feature NOT IN ('explicit', 'loudness', 'mode', 'key', 'time_signature')
)

histogram_bins AS (
    SELECT feature, bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_low,
           lo + bin * (hi - lo) / 20 AS bin_high,
           count(value) FILTER (least(1 + floor(20 * (value - lo) / (hi - lo)), 20) = bin) AS n
    FROM plotted
    JOIN (
        SELECT feature, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
               max(value) + if(min(value) = max(value), 0.5, 0) AS hi
        FROM plotted WHERE value IS NOT NULL GROUP BY ALL
    ) USING (feature), range(1, 21) bins(bin)
    GROUP BY feature, bin, lo, hi
)

class_metrics AS (
    SELECT run_id, model, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (prediction = class) AS predicted,
           count(*) FILTER (label = class AND prediction = class) AS tp,
           tp / greatest(predicted, 1) AS "precision", tp / greatest(support, 1) AS recall,
           2 * tp / (support + predicted) AS f1
    FROM (SELECT DISTINCT run_id, model, unnest([label, prediction]) AS class FROM holdout_scores)
    JOIN holdout_scores USING (run_id, model)
    GROUP BY run_id, model, class
)

roc_areas AS (
    SELECT run_id, model, count(known) FILTER (label = 1) AS n_positive,
           count(known) FILTER (label <> 1) AS n_negative, count(*) - count(known) AS n_unscored,
           (sum(mid_rank) FILTER (label = 1 AND known IS NOT NULL) - n_positive * (n_positive + 1) / 2)
               / nullif(n_positive * n_negative, 0) AS roc_auc
    FROM (
        SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
        FROM (SELECT *, CASE WHEN NOT isnan(score) THEN score END AS known FROM holdout_scores)
        WINDOW by_score AS (PARTITION BY run_id, model ORDER BY known NULLS LAST)
    )
    GROUP BY run_id, model
)

metadata_vectors AS (
    SELECT track_id, list(z ORDER BY axis) AS vector
    FROM (
        SELECT *, coalesce((x - avg(x) OVER feature) / nullif(stddev_pop(x) OVER feature, 0), 0) AS z
        FROM (
            SELECT track_id, unnest([1, 2, 3]) AS axis, unnest([popularity, duration_ms, explicit::INT]) AS x
            FROM catalog WHERE popularity + duration_ms + explicit::INT IS NOT NULL
        )
        WINDOW feature AS (PARTITION BY axis)
    )
    GROUP BY ALL
)

liked AS (
    SELECT request_id, regexp_replace(piece, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS track_id
    FROM (SELECT request_id, unnest(string_split(liked_track_ids, ',')) AS piece FROM rec_requests)
    WHERE track_id <> ''
)

centroids AS (
    SELECT request_id, count(*) AS n_known, [avg(vector[1]), avg(vector[2]), avg(vector[3])] AS centroid
    FROM liked JOIN metadata_vectors USING (track_id) GROUP BY ALL
)

content_lists AS (
    SELECT request_id, track_id,
           coalesce(list_dot_product(centroid, vector)
               / nullif(sqrt(list_dot_product(centroid, centroid) * list_dot_product(vector, vector)), 0), 0)
               AS score_cb,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score_cb, 9) DESC, track_id)::INT AS rank
    FROM (SELECT * FROM centroids, metadata_vectors) ANTI JOIN liked USING (request_id, track_id)
)

user_similarities AS (
    WITH unit AS (
        SELECT *, timed / sqrt(sum(timed * timed) OVER (PARTITION BY user_id)) AS weight FROM pairs WHERE timed > 0
    )
    SELECT a.user_id, b.user_id AS neighbor_id, sum(a.weight * b.weight) AS similarity, count(*) AS shared_tracks
    FROM unit a JOIN unit b ON a.track_id = b.track_id AND a.user_id <> b.user_id GROUP BY ALL
)

collaborative_lists AS (
    SELECT user_id, track_id, coalesce(total, 0) AS score_cf,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score_cf, 9) DESC, track_id)::INT AS rank
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM pairs), (SELECT DISTINCT track_id FROM pairs))
    ANTI JOIN (SELECT * FROM pairs WHERE timed > 0) USING (user_id, track_id)
    LEFT JOIN (
        SELECT s.user_id, track_id, sum(similarity * timed) AS total
        FROM user_similarities s JOIN pairs ON pairs.user_id = neighbor_id GROUP BY ALL
    ) USING (user_id, track_id)
    WHERE (SELECT count(DISTINCT user_id) FROM pairs) >= 2
)

hybrid_lists AS (
    SELECT request_id, c.track_id, score_cb, coalesce(f.score_cf, 0 * best.score_cf) AS listed_cf,
           coalesce(0.6 * score_cb + 0.4 * listed_cf, score_cb) AS score,
           row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, c.track_id)::INT AS rank
    FROM content_lists c JOIN rec_requests USING (request_id)
    LEFT JOIN collaborative_lists best ON best.user_id = nullif(target_user_id, '') AND best.rank = 1
    LEFT JOIN collaborative_lists f ON f.user_id = best.user_id AND f.track_id = c.track_id AND f.rank <= 200
    WHERE c.rank <= 200
)

timeline AS (
    WITH timed AS (SELECT * FROM plays WHERE track_id IS NOT NULL AND played_at IS NOT NULL)
    SELECT user_id, track_id,
           count(*) FILTER (played_at < (SELECT max(played_at) FROM timed) - INTERVAL 336 HOURS) AS earlier
    FROM timed GROUP BY user_id, track_id
)

history AS (
    SELECT *, earlier / sqrt(sum(earlier * earlier) OVER (PARTITION BY user_id)) AS weight
    FROM timeline WHERE earlier > 0
)

history_lists AS (
    SELECT user_id, track_id, coalesce(total, 0) AS score_cf,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score_cf, 9) DESC, track_id) AS rank,
           row_number() OVER (PARTITION BY user_id ORDER BY listeners DESC, track_id) AS popular_rank
    FROM (
        SELECT *
        FROM (SELECT DISTINCT user_id FROM history), (SELECT track_id, count(*) AS listeners FROM history GROUP BY ALL)
    )
    ANTI JOIN history USING (user_id, track_id)
    LEFT JOIN (
        SELECT s.user_id, track_id, sum(similarity * earlier) AS total
        FROM (
            SELECT a.user_id, b.user_id AS neighbor_id, sum(a.weight * b.weight) AS similarity
            FROM history a JOIN history b ON a.track_id = b.track_id AND a.user_id <> b.user_id GROUP BY ALL
        ) s JOIN history ON history.user_id = neighbor_id
        GROUP BY ALL
    ) USING (user_id, track_id)
)
