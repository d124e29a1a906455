"""Small synthetic input tables with nulls, duplicates, ties and deliberately malformed responses."""

import math
import random
from datetime import timedelta
from pathlib import Path

from tastelab.schemas import AUDIO_MEASURES
from tests.support import utc_timestamp, append_rows, make_response

NAMES = [
    "None",
    "NA",
    "007",
    " padded ",
    'say "hi", \\',
    "two\r\nlines",
    "é",
    "é",
    "～",
    "🎧",
    "",
    None,
]
DATES = [
    "1999",
    "1999-05",
    "2020-02-29",
    "2021-02-29",
    "1999-13",
    "0000",
    "unknown",
    "1999-5-1",
    "",
    None,
]
TIMES = [
    "2024-03-10T05:29:59.999Z",
    "2024-03-10T11:00:00+05:30",
    "2024-03-10T05:30:00Z",
    "2024-03-10T02:30:00.000-03:00",
    "2024-03-10T02:30:00",
    "2024-02-30T25:61:00Z",
    "not a time",
    "",
    None,
]
# Synthetic response bodies, one per failure mode.
BROKEN_BODIES = [
    None,
    "",
    " \t\n",
    "{}",
    "null",
    "[]",
    "<html>",
    '{"error": {"status": 429}}',
    '{"items": null, "id": null}',
    '{"Items": [], "ID": "u1"}',
    '{"id": "u1", "items": [{"id": "t1"}], "tracks": [{"id": "t1"}], "next": ',
    '{"id": "u1", "items": [{"id": "t1"}], "tracks": [{"id": "t1"}]} trailing',
    "{'id': 'u1', 'items': []}",
]
NON_FINITE_VALUES = (None, math.nan, math.inf)
TRACK_IDS = [f"t{number}" for number in range(40)] + ["T1", "u1"]
ARTIST_IDS = [f"a{number}" for number in range(12)]
USER_IDS = [f"u{number}" for number in range(14)] + ["007", "7"]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all twelve input tables into the folder."""
    rng = random.Random(seed)
    choice = rng.choice

    def inject_nulls(record: dict) -> dict:
        return {
            name: None if rng.random() < 0.08 else value
            for name, value in record.items()
        }

    def make_array(factory, max_length: int = 6) -> list:
        return [
            choice([None, {}]) if rng.random() < 0.15 else inject_nulls(factory())
            for _ in range(rng.randint(0, max_length))
        ]

    def make_artist_ids() -> str:
        first = choice(ARTIST_IDS)
        second = choice(ARTIST_IDS)
        return choice(
            [
                first,
                f"{first},{second}",
                f"{first},,{first}",
                f"['{first}', '{second}']",
                f" {first}",
                "",
            ]
        )

    def make_metadata() -> dict:
        numeric_fields = {
            "duration_ms": choice([0, 90, 200, 310]),
            "popularity": choice([0, 35, 100]),
        }
        return {**numeric_fields, "explicit": choice([True, False])}

    def make_audio_features(invalid_values: tuple = ()) -> dict:
        measures = {
            name: (
                choice(invalid_values)
                if invalid_values and rng.random() < 0.03
                else rng.random()
            )
            for name in AUDIO_MEASURES
        }
        return {
            **measures,
            "mode": choice([0, 1, None]),
            "key": choice([-1, 2, 10]),
            "time_signature": 4,
        }

    def make_track_record() -> dict:
        album = inject_nulls(
            {
                "id": choice(["b1", ""]),
                "name": choice(NAMES),
                "release_date": choice(DATES),
            }
        )
        artists = make_array(
            lambda: {"id": choice([*ARTIST_IDS[:2], ""]), "name": choice(NAMES)}, 3
        )
        return {
            "id": choice(TRACK_IDS),
            "name": choice(NAMES),
            "album": album,
            "artists": artists,
            "extra": [1],
            **make_metadata(),
        }

    def make_artist_record() -> dict:
        genres = rng.sample(["Pop", " pop", "jazz", "", None], rng.randint(0, 3))
        return {
            "id": choice(ARTIST_IDS),
            "name": choice(NAMES),
            "genres": genres,
            "followers": {"total": 5},
            "popularity": 9,
        }

    def make_audio_record() -> dict:
        return {"id": choice(TRACK_IDS), **make_audio_features()}

    def write_responses(table: str, n_rows: int, factory) -> None:
        rows = []
        for index in rng.sample(range(n_rows), n_rows):
            body, columns = factory()
            body = (
                BROKEN_BODIES[index // 3]
                if index % 3 == 0 and index // 3 < len(BROKEN_BODIES)
                else body
            )
            rows.append(
                make_response(
                    index,
                    body,
                    choice(USER_IDS[:5]),
                    f"2024-04-0{rng.randint(1, 3)}",
                    **columns,
                )
            )
        append_rows(folder, table, rows)

    def make_profile_page():
        return (
            inject_nulls(
                {
                    "id": choice(USER_IDS),
                    "country": choice(["NA", "BR"]),
                    "product": "free",
                }
            ),
            {},
        )

    def make_detail_batch():
        factories = {
            "tracks": make_track_record,
            "artists": make_artist_record,
            "audio_features": make_audio_record,
        }
        entity = choice(list(factories))
        return {entity: make_array(factories[entity])}, {"entity": entity}

    def make_top_page():
        entity = choice(["tracks", "artists"])
        columns = {
            "time_range": choice(["medium_term"] * 3 + ["long_term"]),
            "page_offset": choice([0, 98, 100, 148]),
        }
        return {
            "items": make_array(
                make_track_record if entity == "tracks" else make_artist_record
            )
        }, {"entity": entity, **columns}

    def make_playlist_page():
        if rng.random() < 0.3:
            playlists = make_array(
                lambda: {
                    "id": f"p{rng.randrange(20)}",
                    "name": choice(NAMES),
                    "tracks": {"total": 3},
                }
            )
            return {"items": playlists}, {"entity": "playlists", "page_no": 0}
        body = {
            "items": make_array(lambda: {"track": inject_nulls(make_track_record())}),
            "next": choice([None, None, "more"]),
        }
        playlist_id = choice([None, *[f"p{number}" for number in range(2, 22)]])
        return body, {
            "entity": "entries",
            "playlist_id": playlist_id,
            "page_no": choice([0, 0, 0, 1, 3]),
        }

    def make_play_record() -> dict:
        return {
            "played_at": choice(TIMES),
            "track": inject_nulls(make_track_record()),
            "context": choice([{"type": "album"}, {}]),
        }

    def make_listen_row() -> dict:
        played_at = utc_timestamp("2024-03-10 05:30") + timedelta(
            days=choice([-20, -14, 0]), minutes=-choice([0, 30, 60, 61, 200])
        )
        track_id = choice(
            [TRACK_IDS[0], choice(TRACK_IDS), choice([*TRACK_IDS[:9], "lost"])]
        )
        columns = {
            "played_at": played_at,
            "track_id": track_id,
            "artist_ids": make_artist_ids(),
            "context_type": "album",
        }
        return {
            "user_id": choice([USER_IDS[0], choice(USER_IDS), choice(USER_IDS)]),
            **inject_nulls(columns),
        }

    def make_track_row() -> dict:
        text_fields = {
            name: choice(NAMES)
            for name in ("track_name", "album_id", "album_name", "artist_names")
        }
        base_fields = {
            "track_id": choice(TRACK_IDS),
            "album_release_date": choice(DATES),
            "artist_ids": make_artist_ids(),
        }
        return inject_nulls({**base_fields, **text_fields, **make_metadata()})

    def make_artist_row() -> dict:
        genres = choice(["Pop, pop ,jazz", "", " ,rock", "a,b,c,d,e,f", "folk"])
        base_fields = {
            "artist_id": choice(ARTIST_IDS[:10]),
            "artist_name": choice(NAMES),
        }
        return inject_nulls(
            {**base_fields, "genres": genres, "followers": rng.randrange(99)}
        )

    def make_request_row(request_id: int) -> dict:
        liked_track_ids = ",".join(
            choice([*TRACK_IDS, "", "nope", " t2\t", "\nt0 "])
            for _ in range(rng.randint(0, 4))
        )
        target_user_id = choice([*USER_IDS, "", "nobody", "timeless", "loner"])
        return {
            "request_id": request_id,
            **inject_nulls(
                {"target_user_id": target_user_id, "liked_track_ids": liked_track_ids}
            ),
        }

    def make_score_row(example_id: int) -> dict:
        run_id = rng.randrange(5)
        model_order = rng.randint(1, 2)
        label, prediction = (
            (0, 0) if run_id == 0 else (rng.randint(0, 1), rng.randint(0, 1))
        )
        score = (
            None
            if run_id == 1
            else choice([0.0, 0.07, 0.29, 0.5, 0.57, 1.0, 1.5, -0.1, math.nan, None])
        )
        model_fields = {
            "run_id": run_id,
            "model": "ba"[model_order - 1],
            "model_order": model_order,
        }
        return {
            "example_id": example_id,
            **model_fields,
            "label": label,
            "prediction": prediction,
            "score": score,
        }

    def make_audio_row() -> dict:
        return {
            "track_id": choice([*TRACK_IDS, None]),
            **make_audio_features(NON_FINITE_VALUES),
            "key": choice([2, 3]),
        }

    def make_playlist_row() -> dict:
        text_fields = {
            "id": choice(TRACK_IDS),
            "name": choice(NAMES),
            "playlist": choice(NAMES),
        }
        return {
            **text_fields,
            **inject_nulls(make_metadata()),
            **make_audio_features(NON_FINITE_VALUES),
            "energy": 0.5,
            "liveness": None,
        }

    plays = [make_listen_row() for _ in range(220)]
    plays += [*plays[:20], {"user_id": "timeless", "track_id": "t3"}]
    plays += [
        {
            "user_id": "loner",
            "track_id": "solo",
            "played_at": utc_timestamp("2024-02-01"),
        }
    ]
    rng.shuffle(plays)
    append_rows(folder, "listens", plays)
    append_rows(folder, "tracks", [make_track_row() for _ in range(70)])
    append_rows(folder, "artists", [make_artist_row() for _ in range(18)])
    append_rows(folder, "audio_features", [make_audio_row() for _ in range(60)])
    append_rows(folder, "playlist_tracks", [make_playlist_row() for _ in range(50)])
    append_rows(
        folder,
        "rec_requests",
        [make_request_row(request_id) for request_id in range(40)],
    )
    append_rows(
        folder,
        "holdout_scores",
        [make_score_row(example_id) for example_id in range(120)],
    )
    write_responses("profile_pages", 50, make_profile_page)
    write_responses("top_pages", 60, make_top_page)
    write_responses("detail_batches", 80, make_detail_batch)
    write_responses("playlist_pages", 70, make_playlist_page)
    write_responses(
        "recent_pages", 60, lambda: ({"items": make_array(make_play_record)}, {})
    )
    return str(folder)
