"""Small edge-case datasets for every input table.

All data is synthetic, including the requests, the model replies and the corrupted text.
"""

import math
import random
from datetime import datetime, timedelta

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
FENCE = "```"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
COMPOSED = "Zo\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Zoe\N{COMBINING ACUTE ACCENT}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
LIGATURE = "\N{LATIN SMALL LIGATURE FI}"
EMOJI = "\N{GRINNING FACE}"

# Daylight saving time starts on this date in the test session's time zone, skipping from 02:45 to 03:45.
BASE_TIME = datetime(2025, 9, 28, 1, 0)


def at(minutes: float, microseconds: int = 0) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes, microseconds=microseconds)


def marker(name: str, tags: str) -> str:
    return f"# --- snippet: {name}, tags: {tags} ---"


PEOPLE = [
    ("a", "Ann", 30, 170),
    ("b", "Ann", 30, 170),
    ("c", "ann", 21, None),
    ("d", " Ann", 22, 0),
    ("e", "", 65, 181),
    ("f", None, None, 160),
    ("g", COMPOSED, -1, None),
    ("h", DECOMPOSED, 999, 150),
    ("i", LIGATURE, 40, 175),
    ("j", EMOJI, 18, 176),
    ("", "Nobody", 40, 190),
]

CITIES = [
    *[("Ann", "Oakfield")] * 3,
    ("Ann", "oakfield"),
    ("Ann", None),
    ("", ""),
    (None, "Elmstead"),
    (COMPOSED, "Elmstead"),
    (LIGATURE, "Elmstead"),
    ("Unknown", "Ashford"),
    ("Bo, Jr.", "Ashford"),
]

EDGES = [
    *[("a", "b", "friend")] * 4,
    ("a", "b", "follow"),
    ("b", "a", None),
    ("b", "a", "friend"),
    ("b", "c", "friend"),
    ("c", "a", "follow"),
    ("a", "c", "Friend"),
    ("c", "b", "friend"),
    *[("c", "c", "friend")] * 2,
    ("a", "a", "follow"),
    ("c", "d", "friend"),
    ("e", "a", " friend"),
    ("f", "a", "follow"),
    ("f", "g", "follow"),
    ("i", "i", None),
    ("", "a", "friend"),
    ("a", "x", "friend"),
    ("x", "a", "friend"),
    ("x", "y", "follow"),
    ("a", None, "friend"),
    (None, "a", "friend"),
    (None, "x", None),
    (None, None, None),
    (EMOJI, "z", "follow"),
    (LIGATURE, "z", "follow"),
]

HEADER = "name,age,height,note"
CSV_FILES = [
    ("empty.csv", ""),
    ("header only.csv", HEADER),
    ("_hidden.csv", f"{HEADER}\r\nAnn,22,170,\r\n\r\nAnn,22,170,\n\nAnn,21,171,NULL"),
    (
        "quotes.csv",
        f'{HEADER}\n"Bo, Jr.",40,"","say ""hi""\r\n\nbye"\n"",""," ",""""\n',
    ),
    (
        "slashes.csv",
        f'{HEADER}\nAnn,50,n/a,"ends in \\"\n#Ann,60,-5,back\\slash\n""\n \n,,,\n',
    ),
    (
        "widths.csv",
        f"{HEADER}\nAnn,33\nAnn,34,180,x,surplus\n{HEADER}\nAnn,35,181,x,\n",
    ),
    (
        "numbers.csv",
        HEADER
        + "".join(
            f"\nAnn,{age},160,"
            for age in (
                " 34 ",
                "+34",
                "0" * 30 + "34",
                "34.0",
                "34e0",
                "\t34",
                "3 4",
                "-",
                LARGEST,
                LARGEST + 1,
            )
        )
        + '\nAnn,"34\n",160,\nAnn,\N{ARABIC-INDIC DIGIT THREE}4,160,',
    ),
    ("long.csv", f'{HEADER}\nAnn,70,150,"' + 'a,""b""\n' * 20_000 + '"\n'),
]

STREAM_LINES = [
    (1, "s", at(0), at(0), "red blue red"),
    (2, "s", at(0, 999_999), None, ""),
    (3, None, at(0, 1_000_000), at(4), " two  gaps "),
    (4, "s", at(0.5), at(5), None),
    (
        5,
        "t",
        at(59, 59_999_999),
        at(55, 1),
        f"tab\tkept no{NO_BREAK_SPACE}break Red red.",
    ),
    (6, "t", at(60), at(44, 59_999_999), f"{COMPOSED} {DECOMPOSED}"),
    (7, "t", at(60), at(45), EMOJI),
    (8, "t", at(60), at(45), LIGATURE),
    (9, None, at(110), at(120), "red"),
    (10, None, at(110), None, "red"),
    (11, "u", at(170), at(109), EMOJI),
    (12, "u", at(170), at(110), LIGATURE),
    (13, "s", at(171), at(170), "long " * 5000),
    (14, "s", at(300), None, "   "),
    (-15, "s", at(360), at(2), "red"),
    (LARGEST, "s", at(361), at(363), "blue"),
    (17, "s", at(362), at(352), "blue"),
]

LIBSVM_LINES = [
    None,
    "",
    "   ",
    " # 1 1:2",
    "1",
    "0 1:0 3:-0.0",
    "  +1   1:1.5  2:0.1 4:-2e0 ",
    "1.0 1:2.5 2:0.1 004:.5",
    "1 1:3. 2:0.1 6:1E+1",
    *["0 1:-1 2:0.1"] * 3,
    "-0 1:-2 2:0.1 4:1",
    "0 1:2 2:0.1",
    "1 1:-0.5 2:0.1",
    "-1 1:9 7:3",
    "2.5 2:4",
    "? 1:1",
    "NaN 1:1",
    "1e999 1:1",
    "1d 1:1",
    "1:1 2:2",
    "1 1:",
    "1 1:NaN",
    "1 1:1e999",
    "1 1:-1e999 0:1",
    "1 1:1:1",
    "1 -1:1",
    "1\t1:1",
    "1 1:1\n",
    "1 1:1 # note",
    "1 0:1",
    "1 2147483648:1",
    f"1 5:1 2:1 {'9' * 30}:1",
    "1 2:1 2:1",
    "1 99:1 2:1",
]

_random = random.Random(7)
FEATURE_ROWS = [
    *[
        (
            _random.gauss(4 * label, 1.5),
            _random.gauss(3000 + 2000 * (label % 2), 700),
            label,
        )
        for label in (0, 1, 2)
        for _ in range(25)
    ],
    *[(0.0, 0.0, None)] * 3,
    (1.0, 2500.0, -4),
    *[(9.0, 2000.0, 7)] * 2,
    (None, 1.0, 0),
    (1.0, None, 1),
    (math.nan, 1.0, 2),
    (1.0, math.inf, 9),
    (-math.inf, 1.0, None),
]

EMBEDDINGS = [
    *[[float(i == group) for i in range(64)] for group in range(4) for _ in range(3)],
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    [None] + [1.0] * 63,
    [math.nan] + [1.0] * 63,
    [-math.inf] + [1.0] * 63,
]

SPECIAL_CHARS_NAME = f'say "{COMPOSED}" \\u00E9 [{EMOJI}]\t\x7f'
SNIPPET_FILES = [
    (
        1,
        "b.py",
        f"intro\n{marker('Join', 'sql, joins ,sql')}\r\n a = 1\r b ]]> \r\n{marker('', '')}",
    ),
    (
        1,
        "_a.py",
        f"x = 1  {marker(' Pad ', f'{WIDE_SPACE}p / q,,')} tail\n{NO_BREAK_SPACE}\x1f",
    ),
    (
        1,
        "Z.py",
        f"{marker('Join', 'again')}\n{{request}} $1 \\1\n{marker(SPECIAL_CHARS_NAME, 'odd')}\nbody",
    ),
    (
        1,
        f"{EMOJI}.py",
        marker("A, tags: B", "c --- d") + " " + marker("Same line", "e") + "\nrest",
    ),
    (
        1,
        f"{LIGATURE}.py",
        "# --- snippet: Near miss ---\n" + marker("Split\N{LINE SEPARATOR}line", "x"),
    ),
    (1, "c.PY", marker("Upper", "no")),
    (1, "c.py.bak", marker("Backup", "no")),
    (1, "sub/c.py", marker("Nested", "no")),
    (1, "a null.py", None),
    (1, "a plain.py", "no markers"),
    (
        2,
        "a.py",
        "".join(
            f"{marker(f'Step {i % 1100}', 'many')}\nstep({i})\n" for i in range(1200)
        ),
    ),
    (3, "notes.txt", marker("Join", "no")),
    (4, ".py", marker("Unasked", "sql")),
]

SELECTION_REPLIES = [
    '{"selected_snippets": ["Join", " Pad ", "Join", "join", "Nested", ""]}',
    f'{FENCE}json\n{{"selected_snippets":\n["Join"]}}\n{FENCE}{WIDE_SPACE}',
    '{"selected_snippets": ["say \\"Zo\\u00e9\\" \\\\u00E9 [\\ud83d\\ude00]\\t\\u007f", "\\b\\f\\n\\r\\u0001\\/"]}',
    '{"selected_snippets": [7, null, true, ["Join"], {"a": 1, "a": 2}, "7", "Join"]}',
    '{"selected_snippets": ["Join"], "selected_snippets": "[\\"Join\\"]"}',
    '{"selected_snippets": 1, "selected_\\u0073nippets": [" Pad "]}',
    '{"Selected_Snippets": ["Join"], "inner": {"selected_snippets": ["Join"]}}',
    '{"selected_snippets": null}',
    "{}",
    '["Join"]',
    "{'selected_snippets': ['Join']}",
    '{"selected_snippets": ["Join",]}',
    '{"selected_snippets": ["Join"]} {}',
    '{"selected_snippets": ["Join"]}, "end"]',
    '{"selected_snippets": ["Join"], "score": NaN}',
    f'Here: {FENCE}json\n{{"selected_snippets": ["Join"]}}\n{FENCE}',
    f'{FENCE}\n{{"selected_snippets": ["Join"]}}\n{FENCE}',
    "null",
    "",
    None,
]

CODE_REPLY_CHUNKS = [
    ["<co", None, "de>x = 1</co", "", "de>"],
    ["prose <code> a </code><code>b</code>"],
    ["</code> hi <code></code>"],
    ["</code><code>unclosed"],
    [f"<code>\n{FENCE} \npython\nx\n{FENCE}\n</code>"],
    [f"{FENCE}\nx\n{FENCE}"],
    ["'''python", "ic'''"],
    ["s = '''a'''"],
    [f"{FENCE}python{FENCE}"],
    [FENCE],
    [f"{WIDE_SPACE}<CODE>{EMOJI}</CODE>{FENCE}{FENCE}\x1c"],
    [None, None],
]

REQUESTS = [
    *[
        (i, 1, at(i), f"request {i}: {{listing}} {{context}} $1 \\ ]]>\r\n")
        for i in range(len(SELECTION_REPLIES))
    ],
    (100, 1, at(1), "no reply"),
    (101, None, at(2), " "),
    (102, 99, at(3), "unknown library"),
    (103, 3, at(4), "library without entries"),
    (104, 1, at(500), ""),
    (105, 1, at(600), None),
    (106, 2, at(5), "large library"),
]

MODEL_REPLIES = [
    *[(i, "selection", 0, at(i), text) for i, text in enumerate(SELECTION_REPLIES)],
    *[(0, "selection", 0, at(0), SELECTION_REPLIES[0])] * 7,
    *[
        (i, "selection", 0, at(0), '{"selected_snippets": ["Join", "Join"]}')
        for i in (101, 102, 103, 104, 105, 999)
    ],
    (
        106,
        "selection",
        0,
        at(0),
        '{"selected_snippets": ["Step 1050", "Step 7", "Join"]}',
    ),
    (100, "selection", 1, at(0), SELECTION_REPLIES[0]),
    (100, "Code", 0, at(0), "another stage"),
    *[
        (i, "code", seq, at(-seq), chunk)
        for i, chunks in enumerate(CODE_REPLY_CHUNKS)
        for seq, chunk in enumerate(chunks)
    ]
    * 2,
    *[(106, "code", seq, at(0), f"{seq};") for seq in range(3000, -3, -2)],
    (101, "code", -5, at(0), "before zero"),
    (999, "code", 4, at(0), "unknown request"),
]

RUNS = [
    [
        "log:Analyzing",
        "prompt:selection:a:b",
        'selection:["A", 1, "A"]',
        "log:Generating",
        "prompt:generation:",
        'selection:["broken"',
        'selection:["A"] tail',
        f'selection:{NO_BREAK_SPACE}["A"]',
        "selection:",
    ],
    [
        "log:Generating",
        "log:Generating after Analyzing",
        "log:analyzing",
        'selection:["A"]',
        "selection: null\n",
    ],
    [
        'selection:["A"]',
        'selection:"[\\"A\\"]"',
        "prompt:selection:old",
        "prompt:selection:new",
        "code:Analyzing",
    ],
    [None, "", "log", "Log:Analyzing", " code:x", "other:x", "prompt:selection", ":"],
    ["prompt::", "prompt:other\nkind:x", "log:", "code:", "code::"],
    *[
        [None if chunk is None else f"code:{chunk}" for chunk in chunks]
        for chunks in CODE_REPLY_CHUNKS
    ],
]
_MESSAGES = [
    (run, 3 * seq, at(-seq), text)
    for run, texts in enumerate(RUNS)
    for seq, text in enumerate(texts)
]
_MESSAGES += [(100, seq, at(0), f"code:{seq};") for seq in range(-7, 3000, 7)]
_MESSAGES += [(101, seq, at(0), f"code:{seq};") for seq in (SMALLEST, 5000, LARGEST)]

ROWS_BY_TABLE = {
    "people": PEOPLE,
    "cities": CITIES,
    "edges": EDGES,
    "numbers": [
        (n,)
        for n in (
            0,
            None,
            -1,
            -18,
            18,
            18,
            7,
            1_000_000_006,
            LARGEST - 1,
            SMALLEST,
            *[LARGEST] * 4,
        )
    ],
    "csv_files": CSV_FILES,
    "orders": [
        (key, customer, price)
        for key, (customer, price) in enumerate(
            [
                (1, 100_000.0),
                (1, 100_000.5),
                (1, 3e5),
                (2, 2e5),
                (3, 4e5),
                (None, 5e5),
                (9, 5e5),
            ]
            + [(4, price) for price in (None, math.nan, math.inf, 5.0)]
        )
    ],
    "customer": [(1, "HOME"), (2, "HOME"), (3, None), (4, "home"), (5, "AUTO")],
    "stream_lines": STREAM_LINES,
    "events": [
        *[(1, at(110), "view", 1.5)] * 2,
        (2, at(110, 9_999_999), None, 2.0),
        (3, at(110, 10_000_000), "view", math.nan),
        (4, at(170), "View", None),
        (5, None, "view", 3.0),
        (6, datetime(1969, 12, 31, 23, 59, 55), "view", -math.inf),
    ],
    "libsvm_lines": list(enumerate(LIBSVM_LINES)),
    "feature_rows": [(row_id, *row) for row_id, row in enumerate(FEATURE_ROWS)],
    "embeddings": list(enumerate(EMBEDDINGS)),
    "snippet_files": SNIPPET_FILES,
    "requests": REQUESTS,
    "model_replies": MODEL_REPLIES,
    "run_messages": _MESSAGES[::-1] + _MESSAGES[::2],
}
