"""Small test tables that contain only edge cases.

All names, chat turns, pages and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
TIME = pa.timestamp("us")
VECTOR = pa.list_(pa.float32())
MESSAGES = pa.list_(pa.struct({"role": TEXT, "content": TEXT}))
LARGE_INT = 2**53 + 1
NOON = datetime(2024, 6, 30, 12)

TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    " ",
    "Ünïcode ПРИВЕТ 漢字 🌰 é",
    "same words here",
    "HERE  same\twords",
    "x" * 500,
    "🌰" * 1203,
    "a\n\n\n" + "word " * 230 + "\n\n\n\n" + "y" * 501 + " tail\nend",
    "\n\n".join(f"line {n} " * n + "\nshort" for n in range(1, 90, 7)),
    " ".join("z" * (n * 37 % 480 + 1) for n in range(20)),
    "long " * 1600,
    "long " * 1600 + "!",
]

PAGES = [
    None,
    "",
    "plain text, 1 < 2 & 3 > 2",
    "<HTML LANG=en-GB><TITLE>\n A &amp;lt; tutorial </TITLE><P CLASS='a>b'>one<BR/>two</P>",
    "<html xml:lang='de' data-lang=\"x\" lang=''><title></title><body>&nbsp;kept&nbsp;</body>",
    "<!-- <html lang=no><title>tutorial</title> --><html><title>Tutorial</title>tutorial",
    '<script>var s = "<title>tutorial</title><!--";</script><title>tutorials</title>--> on',
    "<style>p>b{}</style ><pre>  a\n\n b </pre><preface>c</preface><h7>d</h7><!-- open",
    "<<b>p>not a tag<img alt=\"<!-- x -->\" src = 'y>z'>&#x2014;&#39;<script>never closed <p>",
    "<p don't>apostrophe</p><title>first</title><title>second tutorial</title>",
    "<!DOCTYPE html><title>runs to the end of a tutorial",
    "<div><br></div>",
    "<p>" + "many words " * 150 + "</p><p>" + "w" * 700,
]

RESPONSES = [
    None,
    "",
    "null",
    "[{}]",
    "{}",
    '{"choices": [{"message": {"content": "cut',
    '{"choices": []} trailing',
    '{"choices": []}, {"choices": []}',
    '{"choices": []}]',
    "{'choices': []}",
    '{"error": null, "choices": '
    '[{"finish_reason": 7, "message": {"content": " \\u00e9\\n\\"\\\\ "}}]}',
    '{"error": {"code": 429}, "choices": [{"finish_reason": "stop", "message": {"content": "x"}}]}',
    '{"error": "down", "usage": {"prompt_tokens": "5", "completion_tokens": 5.0}}',
    '{"error": {"code": "busy"}, "usage": {"prompt_tokens": -2, "completion_tokens": 3000000000}}',
    '{"choices": [{"message": {"content": 12}}, {"message": {"content": "second"}}], "usage": []}',
    ' {"choices": [{"message": {"content": ""}}], "usage": {"prompt_tokens": true}}\n',
    '{"choices": {"message": {"content": "not in a list"}}}',
]

FEEDS = {
    "people": [
        "first_name,last_name,age,gender",
        "",
        " ",
        ",,,",
        '"","a ""b"", c", 30 ,M',
        '"""",back\\,"31",F',
        'a"b,c,1,M',
        '"open,c,1,M',
        '"a"b,c,1,M',
        ' "a",b,1,M',
        "a,b,1",
        'a,b,1,M,""',
        "Zoë\t,漢,2147483648,m",
        "first_name,last_name,age,gender",
        '"' + 'long, ""field"" ' * 3000 + '",b,1,F',
    ],
    "ratings": [
        "userId,movieId,rating,timestamp",
        "1,1,0.5,100",
        "1,2,4,99",
        "2,1,3.5,0",
        "7,7,1.0,5",
        "7,7,2.0,5",
        "007,8,10.25,999999999999999999",
        "1,1,4.,200",
        "1,1,.5,200",
        '1,1,"4.0",200',
        "1,1,4.0,200 ",
        "1,1,4.0,1000000000000000000",
        "-1,1,four,200",
    ],
    "tags": [
        'userId,"movie,Id",tag,',
        '1,2," Funny, ""sort of"" ",1710037800',
        '"3",004, ,9999999999',
        "1,2,,5",
        "1,2,late,10000000000",
        "+1,2,signed,5",
    ],
    "links": [
        "movieId,imdbId,tmdbId,spare",
        "1,0012,1e3,",
        f"{LARGE_INT},0,{2**63},",
        "-0,00,.5,",
    ],
    "movies": ["movieId,title,genres"],
}


def _table(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def _random_vectors(n: int, width: int, seed: int) -> list[list[float]]:
    return (
        (np.random.default_rng(seed).normal(size=(n, width)) / width**0.5)
        .round(3)
        .tolist()
    )


def _invalid_vectors(vector: list[float]) -> list:
    tail = vector[1:]
    return [
        None,
        [],
        tail,
        [*vector, 0],
        *([invalid, *tail] for invalid in (None, nan, inf, -inf)),
    ]


def _people() -> pa.Table:
    ages = [
        None,
        "",
        "30",
        "+31",
        "\t32\n",
        "33.0",
        "2147483647",
        "2147483648",
        "-1",
        "٣٤",
        "35 ",
    ]
    names = [None, "", " padded ", 'a "b", c', "line\nbreak", "cr\r\nlf\r"]
    names += ["#", "back\\", '""', "漢"]
    genders = [None, "M", "F", "m", " F", ""]
    rows = [
        (names[n % 10], names[n // 3 % 10], ages[n % 11], genders[n % 6])
        for n in range(60)
    ]
    header = ("first_name", "last_name", "age", "gender")
    return _table(dict.fromkeys(header, TEXT), [*rows, *rows[:9], header])


def _csv_lines() -> pa.Table:
    rows = [
        (
            f"{feed}_{file}.csv",
            line_no,
            feed,
            line if file == 0 or line_no > 1 else "other,header",
        )
        for feed, lines in FEEDS.items()
        for file in (1, 0)
        for line_no, line in enumerate(lines, 1)
    ]
    return _table(
        {"file_name": TEXT, "line_no": LONG, "feed": TEXT, "line": TEXT}, rows
    )


def _films() -> dict[str, pa.Table]:
    movies = [
        (1, "Paper Kite (2004)", "Comedy|Drama"),
        (2, 'Café, "Le"\n(2010)  ', "Comedy|Drama"),
        (3, "Threshold (2000)", "Drama|Drama|"),
        (4, "Harbour (Le Port) (2005)", "drama| War"),
        (5, None, None),
        (6, "(12) Winters (2009)", "(no genres listed)"),
        (7, "Orphan Reel (2012)", "Drama"),
        (8, "Open ( +2001", ""),
        (9, "Nested (2003(x) (2004)\n", None),
        (10, "Never Scored (2020)", "Western"),
        (LARGE_INT, "Not A Number (2021)", "Horror"),
    ]
    links = [(n, f"{n:07d}", n) for n in (1, 2, 2, 3, 4, 5, 6, 8, 9, 10, LARGE_INT, 99)]
    links += [(2, None, None), (2, None, None), (3, "", -5)]
    pairs = [(user, movie) for user in range(25) for movie in range(1, 10)]
    ratings = [(user, movie, (user * movie % 10 + 1) / 2, 100) for user, movie in pairs]
    ratings += [(LARGE_INT, movie, None, None) for movie in range(1, 21)]
    ratings += [(1, movie, 3.25, -5) for movie in range(11, 22)]
    ratings += [(2, movie, 3.3, 0) for movie in range(30, 40) for _ in range(7)]
    ratings += [
        (1, LARGE_INT, nan, 7),
        (1, LARGE_INT, 4.0, 7),
        *[(1, 1, 5.0, 100)] * 150,
    ]
    return {
        "movies": _table({"movie_id": LONG, "title": TEXT, "genres": TEXT}, movies),
        "movie_links": _table(
            {"movie_id": LONG, "imdb_id": TEXT, "tmdb_id": LONG}, links
        ),
        "ratings": _table(
            {"user_id": LONG, "movie_id": LONG, "rating": DOUBLE, "rated_at": LONG},
            ratings,
        ),
    }


def _questions() -> pa.Table:
    rows = [
        (n, TEXTS[n * 3 % 7], body, 1, [5, None, 9][n % 3])
        for n, body in enumerate(TEXTS)
    ]
    rows += [(5, "same", body, 2, 9) for body in ("b", "B", "é", "🌰", "￮", None)]
    rows += [(20, "a\nb", "c", 1, 1), (20, "a", "b\nc", 1, 1), (21, " ", "", 1, 70)]
    rows += [
        (LARGE_INT, "t", "b", *counts)
        for counts in ((0, 99), (1, 3), (4, 8), (None, 98))
    ]
    rows += [(-3, "t", "b", 1, 8), (30, "unliked", "text", -1, 50), *rows[:8]]
    columns = {
        "id": LONG,
        "title": TEXT,
        "body": TEXT,
        "score": LONG,
        "view_count": LONG,
    }
    return _table(columns, rows)


def _vector_lines() -> pa.Table:
    def to_json(key: object, components: object) -> str:
        return json.dumps({"id": key, "embedding": components})

    vectors = _random_vectors(30, 768, seed=1)
    string_vectors = [[f"{value:e}" for value in vector] for vector in vectors]
    lines = [to_json(str(n % 24), vector) for n, vector in enumerate(string_vectors)]
    lines += [
        to_json(key, vectors[0])
        for key in ("05", "é", "🌰", "￮", " ", str(LARGE_INT), "0", "0")
    ]
    invalid_values = (
        None,
        "nan",
        "inf",
        "None",
        "",
        " 1",
        "1f",
        "0x1p3",
        "1e",
        "1e999",
        True,
        [1],
        "1,2",
    )
    lines += [
        to_json("1", [component, *string_vectors[0][1:]])
        for component in invalid_values
    ]
    lines += [to_json(key, string_vectors[1]) for key in (None, "", 7, ["7"])]
    invalid_shapes = (
        None,
        "[]",
        {},
        [],
        string_vectors[0][1:],
        [*string_vectors[0], "0"],
    )
    lines += [to_json("2", value) for value in invalid_shapes]
    lines += ["", " \t", "[]", "null", lines[3][:-1], lines[3] + "x", lines[3] * 2]
    rows = [(f"vectors_{n % 3}.json", n // 3 + 1, text) for n, text in enumerate(lines)]
    return _table({"file_name": TEXT, "line_no": LONG, "line": TEXT}, rows)


def _passages() -> pa.Table:
    valid = _random_vectors(1100, 64, seed=2)
    # A third of all records share the same vector.
    vectors = [
        *valid,
        *[valid[0]] * 560,
        [0.0] * 64,
        [-0.0] * 64,
        *_invalid_vectors(valid[1]),
    ]
    vectors.append([3 * value for value in valid[2]])
    timestamps = [NOON + timedelta(days=days) for days in (0, 0.5, -200, 95)]
    ids = ["hot" if n % 3 == 0 else f"p{n % 700}" for n in range(len(vectors))]
    rows = [
        (
            LARGE_INT - n,
            ids[n],
            [None, "a"][n % 2],
            TEXTS[n % 7],
            vector,
            timestamps[n % 11 % 4],
        )
        for n, vector in enumerate(vectors)
    ]
    rows.append(
        (0, "hot", None, "its quarter has no usable record", None, datetime(2026, 1, 1))
    )
    columns = {
        "record_id": LONG,
        "id": TEXT,
        "site": TEXT,
        "text": TEXT,
        "vector": VECTOR,
    }
    return _table(columns | {"written_at": TIME}, rows)


def _search_queries() -> pa.Table:
    def make_vectors(width: int, seed: int) -> list:
        stored = _random_vectors(3, width, seed)
        return [
            *stored,
            stored[1],
            [0.0] * width,
            *_invalid_vectors(stored[0]),
            *_random_vectors(12, width, 9),
        ]

    texts = [*TEXTS[4:7], "word b tail", "no overlap", *TEXTS[:4]] * 3
    rows = list(zip(range(-1, 99), texts, make_vectors(768, 1), make_vectors(64, 2)))
    columns = {
        "query_id": LONG,
        "text": TEXT,
        "question_vector": VECTOR,
        "passage_vector": VECTOR,
    }
    return _table(columns, rows)


def _web_pages() -> pa.Table:
    rows = [
        (n, f"https://site.example/{n}", NOON, page) for n, page in enumerate(PAGES)
    ]
    next_day = NOON + timedelta(days=1)
    refetches = [
        (next_day, None),
        (next_day, "<p>"),
        (NOON, "tie"),
        (next_day, "new"),
    ] * 3
    for n, (fetched_at, page) in enumerate(refetches):
        url = f"https://again.example/{n}"
        rows += [
            (100 + n, url, NOON, PAGES[-1]),
            (LARGE_INT + n, url, fetched_at, page),
        ]
    return _table(
        {"fetch_id": LONG, "url": TEXT, "fetched_at": TIME, "html": TEXT}, rows
    )


def _chat() -> dict[str, pa.Table]:
    user_msg = ("user", 'a "quote", a \\ and\na break é🌰')
    message_lists = [
        None,
        [],
        [None],
        [user_msg],
        [("user", "")],
        [("user", None)],
        [("User", "x")],
    ]
    message_lists += [
        [(None, "x"), user_msg],
        [user_msg, ("assistant", "x")],
        [("system", "x"), user_msg],
    ]
    calls = [
        (
            n,
            NOON + timedelta(hours=4 * n),
            [None, "a", "A"][n % 3],
            message_lists[n % 10],
            response,
        )
        for n, response in enumerate(RESPONSES)
    ]
    turns = [(1, 5, "user", text) for text in ("b", "b", "B", "🌰", "￮", "", None)]
    turns += [
        (1, 5, "assistant", "z"),
        (1, -1, "user", "first"),
        (1, None, "system", "no turn"),
    ]
    turns += [
        (2, 1, "user", "x"),
        (2, 9, "system", "late"),
        (3, 1, "tool", "x"),
        (3, 2, None, "x"),
    ]
    columns = {"call_id": LONG, "sent_at": TIME, "engine": TEXT, "messages": MESSAGES}
    return {
        "chat_calls": _table(columns | {"response": TEXT}, calls + calls[9:] * 2),
        "conversations": _table(
            {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT}, turns
        ),
    }


def _array_pairs() -> pa.Table:
    pairs = [
        ([1, 2, 3, 4, 5], [1.5, 2.5, 3.5, 4.5, 5.5]),
        (None, [1.0]),
        ([7, 7, 7], None),
        ([], []),
        ([1, 2], [1.5]),
        ([0, None, 3, -1], [inf, 1.0, None, nan]),
        ([2**63 - 1, 2**63 - 2, 2**63 - 6], [0.0, -inf, 1e300]),
        ([2**63 - 1, -(2**63), 4], []),
    ]
    columns = {"pair_id": LONG, "a": pa.list_(LONG), "b": pa.list_(DOUBLE)}
    return _table(columns, [(n, *pair) for n, pair in enumerate(pairs)])


def _documents() -> pa.Table:
    texts = [*TEXTS, *TEXTS[1:7] * 9]
    rows = [
        (LARGE_INT - 7 * n, text, [None, "a", None, "A"][n % 4])
        for n, text in enumerate(texts)
    ]
    return _table(
        {"doc_id": LONG, "text": TEXT, "source": TEXT}, [*rows, (-1, None, "silent")]
    )


def _events() -> pa.Table:
    cutoff = datetime(2024, 1, 15, 15, 35)
    # The last timestamp falls in a DST gap, so it does not exist in the test session's time zone.
    timestamps = [None, cutoff, cutoff + timedelta(microseconds=1)]
    timestamps += [datetime(2024, 12, 31, 23, 59, 0, 120000)]
    timestamps += [datetime(2024, 3, 10, 2, 30)] * 2
    return _table(
        {"event_id": LONG, "ts": TIME},
        [(n // 2, ts) for n, ts in enumerate(timestamps)],
    )


def write_tables(output_dir: Path, *, empty: bool = False) -> str:
    """Write all tables as Parquet. If ``empty`` is set, only ``search_queries`` has rows."""
    embeddings = [[], [], [], [1.0, 2.0], [0.0, None], [0.0], [nan], None]
    tables = {
        "people": _people(),
        "csv_lines": _csv_lines(),
        **_films(),
        "questions": _questions(),
        "vector_lines": _vector_lines(),
        "passages": _passages(),
        "search_queries": _search_queries(),
        "web_pages": _web_pages(),
        "pages": _web_pages()
        .drop_columns("fetched_at")
        .rename_columns({"fetch_id": "page_id"}),
        **_chat(),
        "array_pairs": _array_pairs(),
        "documents": _documents(),
        "events": _events(),
        "embeddings": _table(
            {"vec_id": LONG, "embedding": VECTOR}, list(enumerate(embeddings))
        ),
    }
    for name, table in tables.items():
        output_table = (
            table.slice(0, 0) if empty and name != "search_queries" else table
        )
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)
