"""A small edge-case dataset. All of the data, including the corrupted text, is synthetic."""

from __future__ import annotations

import json
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.support import (
    at_hour,
    make_audio_features,
    create_data_dir,
    make_catalog_row,
    make_lookup_response,
    make_playlist_response,
    make_stored_chart,
    make_track,
)
from trackloom.schemas import AUDIO_FEATURES, SCALED_COLUMNS

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "NULL",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "old\rmac",
    "dos\r\nfile",
    "\n",
    "#hash",
    'nul\0"quoted"',
    "${spark.app.name}",
    "it's",
    "ZÉVIM",
    "Zevor",
    "zévor",
    "the Zévors 🎸",
    "￮",
    None,
]
GENRES = ["reel", "Reel", "reel ", "hum", "névé", "🎸", "￮", "it's ${x}\\", "", None]


def catalog_rows() -> list[dict]:
    rows = [
        make_catalog_row(
            3 * n,
            artist_name=EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            popularity=None if n % 31 == 5 else n * 7 % 101,
            year=[1961, 2000, 2010, 2023][n % 4] if n % 37 else None,
            genre=GENRES[n % len(GENRES)] if n % 3 else "reel",
        )
        for n in range(240)
    ]
    rows += [
        make_catalog_row(
            1_000 + n, sound=9, track_id="t1000" if n % 2 else f"t{1_000 + n}"
        )
        for n in range(120)
    ]
    rows += [
        make_catalog_row(2_000 + n, sound=7, energy=value)
        for n, value in enumerate([nan, None, inf, -inf])
    ]
    rows += [
        make_catalog_row(2_010, sound=8, tempo=0.0),
        make_catalog_row(2_011, sound=8, tempo=-0.0, track_id=None),
    ]
    return [
        *rows,
        make_catalog_row(-5, liveness=None, track_id="t6"),
        make_catalog_row(2**40, track_id="t9", genre="hum"),
    ]


def vector_rows() -> list[dict]:
    rng = np.random.default_rng(1)
    rows = [
        (3 * n, [0, 0, 4, 9, None][n % 5], (rng.integers(0, 4, 7) / 3).tolist())
        for n in range(1, 240)
    ]
    rows += [(1_000 + n, 4, [0.1] * 7) for n in range(230)]
    rows += [
        (5_000, -3, [0.0] * 7),
        (5_001, 0, [-0.0] * 7),
        (2**40, 9, [0.3] * 7),
        (5_002, None, [1e39] + [0.0] * 6),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.5] * 6,
        [0.5] * 8,
        *([0.5] * 6 + [value] for value in (None, nan, inf, -inf)),
    ]
    rows += [(-n, 0, embedding) for n, embedding in enumerate(invalid_embeddings)]
    return [
        {"unique_id": id_, "cluster": cluster, "embedding": embedding}
        for id_, cluster, embedding in rows
    ]


def malformed_bodies(body: str) -> list[str | None]:
    invalid_syntax = [
        body.replace('"', "'"),
        body.replace(", ", " ", 1),
        body.replace('"id":', '"id"', 1),
    ]
    return [
        None,
        "",
        " ",
        body[:-1],
        body[:40],
        body + "}",
        body + " x",
        body + body,
        "<html>",
        *invalid_syntax,
    ]


def edge_case_tracks() -> list[dict]:
    dates = [
        "1994",
        "0000",
        "",
        "-5",
        "19945",
        "1994\n",
        "١٩٩٤",
        " 1994",
        "+199",
        "7-",
        None,
    ]
    return [
        *(
            make_track(
                f"d{n}",
                album={
                    "release_date": date,
                    "images": [{"url": str(i)} for i in range(n % 5)],
                },
            )
            for n, date in enumerate(dates)
        ),
        *(
            make_track(f"n{n}", name=text, artists=[{"id": "shared", "name": text}])
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ),
        make_track("t3", preview_url=None, artists=[], album=None, external_urls=None),
        make_track(
            "t12",
            preview_url="",
            artists=[None, {"id": "second"}],
            album={"images": [None]},
        ),
        make_track(
            "T12",
            artists=None,
            external_urls={"app": "elsewhere"},
            extra={"id": "nested"},
        ),
        make_track(None),
        {"id": ""},
    ]


def playlist_rows() -> list[dict]:
    rows = [
        make_playlist_response(1, "top", 5, ["t9", "t15", "t18", "t21"]),
        make_playlist_response(
            2,
            "top",
            9,
            [
                "t15",
                "t9",
                None,
                "t15",
                "t1000",
                "t24",
                make_track("t21", popularity=None),
            ],
        ),
        make_playlist_response(3, "top", 1, ["t27", "t21"]),
        make_playlist_response(
            4, "top", 9, ["t15", "t24", {"name": "no id"}, "t18", "t1002", "gone"]
        ),
        make_playlist_response(5, "top", 20, []),
        make_playlist_response(6, "top", 21, [None, make_track(None)]),
        make_playlist_response(7, "top", 22, ["t30"], http_status=503),
        make_playlist_response(8, "top", 23, ["t30"], http_status=None),
        make_playlist_response(9, "fresh", 2, edge_case_tracks()),
        make_playlist_response(10, "all left", 2, ["t9", "t33"]),
        make_playlist_response(11, "broken", 2, ["t36"]),
    ]
    bodies_without_items = [
        "null",
        "7",
        "[]",
        "{}",
        '{"tracks": null}',
        '{"tracks": {"items": null}}',
    ]
    bodies = [*malformed_bodies(rows[0]["body"]), *bodies_without_items]
    return [
        *rows,
        rows[1],
        *(
            make_playlist_response(20 + n, "top", 30, [], body=body)
            for n, body in enumerate(bodies)
        ),
    ]


def lookup_rows() -> list[dict]:
    def make_artist(artist_id: str | None, **overrides) -> dict:
        return {
            "id": artist_id,
            "name": f"name {artist_id}",
            "followers": {"total": 2**33},
            **overrides,
        }

    rows = [
        make_lookup_response(
            1,
            "tracks",
            3,
            [
                *edge_case_tracks(),
                None,
                make_track("t39"),
                make_track("t39", popularity=1),
            ],
        ),
        make_lookup_response(
            2,
            "tracks",
            9,
            [
                make_track("t39", preview_url=None, artists=[]),
                make_track("t15", popularity=99),
            ],
        ),
        make_lookup_response(
            3,
            "tracks",
            1,
            [make_track("t42"), make_track("t0")],
            requested_ids=["t42", "t42", None, "T42"],
        ),
        make_lookup_response(
            4, "tracks", 2, [make_track("t45")], batch_id=5, attempt=2, http_status=429
        ),
        make_lookup_response(5, "tracks", 1, [make_track("t45")]),
        make_lookup_response(
            6,
            "artists",
            4,
            [
                make_artist("by-t39", popularity=3),
                None,
                make_artist(None),
                make_artist("by-t15", images=[]),
            ],
        ),
        make_lookup_response(
            7,
            "artists",
            4,
            [
                make_artist("by-t39", followers=None),
                make_artist("shared", images=[{"url": "only"}]),
            ],
        ),
        make_lookup_response(
            8,
            "audio_features",
            2,
            [
                make_audio_features(9, id="t9"),
                None,
                make_audio_features(1, id="new", tempo=300),
                make_audio_features(2, id="t12"),
            ],
        ),
        make_lookup_response(
            9,
            "audio_features",
            6,
            [
                make_audio_features(3, id="t12", energy=None),
                {"id": "bare"},
                make_audio_features(4, id=None),
            ],
        ),
        make_lookup_response(
            10, "audio_features", 1, [make_audio_features(5, id="t9")]
        ),
        make_lookup_response(
            11,
            "audio_features",
            8,
            [],
            body=json.dumps(make_audio_features(6, id="t9")),
            requested_ids=["t9"],
        ),
        make_lookup_response(
            12, "artists", 8, [None], body='{"tracks": [{"id": "x"}]}'
        ),
        make_lookup_response(13, "audio_features", 8, [None]),
    ]
    for base_row in (rows[2], rows[9]):
        for body in malformed_bodies(base_row["body"]):
            rows.append(
                {
                    **base_row,
                    "response_id": 100 + len(rows),
                    "batch_id": 100 + len(rows),
                    "body": body,
                }
            )
    return [*rows, rows[0], rows[3]]


def chart_rows() -> list[dict]:
    top_entries = [
        ("t9", 1, "up"),
        ("t15", 3, "up"),
        ("t15", 3, "down"),
        ("t15", None, "new"),
        ("t18", 4, None),
    ]
    top_entries += [
        ("t24", None, "new"),
        ("t24", None, None),
        ("gone", 2, "still"),
        ("t99", None, "up"),
        (None, 9, "up"),
    ]
    return [
        make_stored_chart("top", *top_entries),
        make_stored_chart("all left", ("t9", None, "new"), ("t48", None, "down")),
        make_stored_chart("idle", ("t9", 1, "still")),
        {
            "playlist_id": "broken",
            "body": make_stored_chart("broken", ("t36", 2, "up"))["body"][:-1],
        },
        {"playlist_id": "gaps", "body": '{"items": [null, {"track_id": "t9"}]}'},
        {"playlist_id": "silent"},
    ]


def text_lines(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def vector_line_rows() -> list[dict]:
    rng = np.random.default_rng(2)
    valid_lines = [
        f"{n},{','.join(map(str, rng.integers(0, 3, 7)))},{n % 3 // 2}"
        for n in range(90)
    ]
    vector = "1,2,3,4,5,6,7"
    edge_cases = [f"{n},5,5,5,5,5,5,5,0" for n in range(100, 114)] + [
        f"{n},{vector},0" for n in range(120, 134)
    ]
    edge_cases += [
        f"3.0, {vector} ,1e0",
        f"2e2,{vector},7",
        f"9007199254740993,{vector},1",
        "+201,.5,1.,-2E-1,0,0,0,0,-0",
    ]
    edge_cases += [
        f"1.5,{vector},0",
        f"202,{vector},0.5",
        f"203,{vector},2147483648",
        f"1e19,{vector},0",
        f"204,{vector}",
        "",
        " ",
    ]
    edge_cases += [
        f"205,{invalid},2,3,4,5,6,7,0"
        for invalid in ("", "nan", "inf", "1e999", "1d", "0x1", "1 2", "1_0", "1,1")
    ]
    return text_lines(
        {
            "b.csv": [f"999,{vector},0", *valid_lines, valid_lines[0]],
            "a b.csv": ["id", *edge_cases],
            "c.csv": ["id"],
        }
    )


def catalog_line_rows() -> list[dict]:
    def make_line(
        index="1", artist="Ann", popularity="5", danceability="0.5", last_field="4"
    ) -> str:
        return f"{index},{artist},Song,t1,{popularity},2001,reel,{danceability},0.1,3,-7.5,1,0,0,0,0,0,120,1000,{last_field}"

    artists = [
        '"Ann, ""B"""',
        '""',
        '""""',
        " Ann ",
        "NULL",
        "a\\",
        '"a\\"',
        '12" mix',
        '"open',
        '"a"b',
        "a,b",
        "#1",
    ]
    lines = [
        make_line(),
        make_line(),
        *(make_line(artist=artist) for artist in artists),
        "",
        "  ",
        "," * 19,
        "7" + "," * 19,
    ]
    lines += [
        make_line(index=index)
        for index in ("", '"8"', "-9", "1.0", "9223372036854775808")
    ]
    lines += [
        make_line(popularity=value)
        for value in (
            "",
            "+5",
            "007",
            "5.0",
            " 5",
            "NaN",
            "2147483648",
            '"1,000"',
            '""',
        )
    ]
    lines += [
        make_line(danceability=value)
        for value in ("NaN", "nan", "Inf", "1e-3", ".5", "5.", "1d", "1e999", '"2"')
    ]
    lines += [make_line(last_field=value) for value in ("", "4,", '"4')]
    return text_lines(
        {
            "first.csv": [",artist_name", *lines],
            "second.csv": [make_line("99"), make_line("2")],
        }
    )


def network_rows() -> list[dict]:
    genres = [
        *(f"unheard {n}" for n in range(78)),
        "hum",
        "reel",
        "névé",
        "it's ${x}\\",
    ]
    architectures = {
        "plain": (AUDIO_FEATURES, [8, 4, 2, 4, 8]),
        "weighted": (SCALED_COLUMNS, [8, 4, 2, 4, 8]),
        "audio": (AUDIO_FEATURES[::-1], [6, 2, 6]),
        "genre": (genres, [32, 1, 32]),
    }
    rng, rows = np.random.default_rng(3), []
    for network, (input_names, hidden_widths) in architectures.items():
        widths = [len(input_names), *hidden_widths, len(input_names)]
        for layer in range(1, len(widths)):
            rows.append(
                {
                    "layer_name": f"{network}.{layer}",
                    "network": network,
                    "layer": layer,
                    "activation": {
                        len(widths) // 2: "linear",
                        len(widths) - 1: "sigmoid",
                    }.get(layer, "relu"),
                    "input_names": list(input_names) if layer == 1 else None,
                    "weights": rng.normal(
                        0, 0.5, (widths[layer], widths[layer - 1])
                    ).tolist(),
                    "bias": rng.normal(0.2, 0.2, widths[layer]).tolist(),
                }
            )
    return rows[::-1]


def write_edge_case_tables(output_dir: Path) -> str:
    stored_tracks = [
        {
            "track_id": f"t{3 * n}",
            "track_name": EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            "track_preview_url": ["clip", "", None][n % 3],
            "track_popularity": n,
            "artist_id": [
                "shared",
                "unknown",
                None,
                EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)],
            ][n % 4],
        }
        for n in range(130)
    ]
    requested_ids = [
        "t9",
        "t9",
        "t6",
        "t1000",
        "t1118",
        "t12",
        " t12",
        "T12",
        None,
        "t2000",
        "t717",
        *["t15"] * 9,
    ]
    requests = [
        {"request_id": n, "requested_at": at_hour(-n), "track_id": id_}
        for n, id_ in enumerate(requested_ids)
    ]
    return create_data_dir(
        output_dir,
        track_catalog=catalog_rows()[::-1],
        catalog_lines=catalog_line_rows()[::-1],
        playlist_responses=playlist_rows(),
        lookup_responses=lookup_rows(),
        stored_tracks=[
            *stored_tracks,
            {"track_id": "t1000", "track_preview_url": "clip"},
            {"track_id": "9 lives"},
        ],
        stored_artists=[
            {"artist_id": "shared", "artist_name": "Shared"},
            {"artist_id": "by-t42", "artist_name": ""},
        ],
        stored_charts=chart_rows(),
        track_vectors=vector_rows()[::-1],
        vector_lines=vector_line_rows()[::-1],
        recommend_requests=[*requests, requests[0]],
        network_layers=network_rows(),
    )
