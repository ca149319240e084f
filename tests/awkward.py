"""Small synthetic versions of every input table, with intentional data quality issues."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from math import inf, nan
from tests.support import LAST_SATURDAY, report, make_staging_rows

_rng = random.Random(7)
BASE_TIMESTAMP = datetime(2024, 12, 1, 12, 0, 0, 250)
JOB_1 = "20240102_000000_a"
JOB_2 = "20240310_000000_b"
JOB_3 = "20241231_000000_c"
BAD_DATES = [
    "",
    "2024-02-30",
    "2024-3-9",
    " 2024-06-01",
    "2024-06-01\n",
    "２０２４-06-01",
    "NaT",
]


def _random_ints(n: int, low: int = 0, high: int = 40) -> list[int]:
    return [_rng.randint(low, high) for _ in range(n)]


_RANDOM_DATES = [
    date(2019, 12, 25) + timedelta(days=_rng.randrange(1200)) for _ in range(250)
]
_YEAR_BOUNDARY_DATES = [
    date(y, 1, 1) + timedelta(days=k) for y in range(2020, 2024) for k in range(-3, 3)
]

STAGING = [
    *make_staging_rows("1", _random_ints(200), "Ash"),
    *make_staging_rows("1", _random_ints(60), "Birch")[::2],
    *make_staging_rows("1", _random_ints(70), "Cedar", last=date(2024, 5, 31)),
    *make_staging_rows("1", [5] * 5, "Elm"),
    *make_staging_rows("1", [1, 2, 3, 9], "ash"),
    *make_staging_rows("1", [4], "Ash\xa0") * 3,
    *make_staging_rows("1", [-3, 7], "Ash"),
    *make_staging_rows("01", [1, 2, 3]),
    *make_staging_rows("2", [0] * 180),
    *make_staging_rows("2", [0] * 3, "Birch"),
    *make_staging_rows("2", [0] * 3, "Cedar"),
    *make_staging_rows("3", range(53), last=date(2024, 5, 31)),
    *(row for state in "ABCDEFG" for row in make_staging_rows("4", [2, 0, -1], state)),
    *[
        ("5", "Ash", _rng.randint(-2, 9), str(day))
        for day in _RANDOM_DATES + _YEAR_BOUNDARY_DATES
    ],
    *make_staging_rows("Fièvre, a/b = 50% *§", _random_ints(14)),
    *make_staging_rows("Note: données révisées. " * 12, [2]),
    *make_staging_rows("", [1, 2], ""),
    *make_staging_rows("\U0001f9a0", [3], "￮"),
    *[("1", "Ash", 9, text) for text in BAD_DATES * 2],
    ("9", "Ash", 1, "never"),
]

RAW = [
    *[
        (
            _rng.choice([JOB_1, JOB_2, JOB_3]),
            BASE_TIMESTAMP + timedelta(hours=_rng.randint(-400, 400)),
            _rng.choice(["1", "01", "7", None]),
            _rng.choice(["Ash", "Ash\xa0", "Birch", "", None]),
            _rng.choice([0, 4, 7, -1, None]),
            _rng.choice(["2024-11-16", "2024-11-23", "2024-11-30", "2024-02-30", None]),
        )
        for _ in range(600)
    ],
    ("20250101_000000_only_bad_rows", BASE_TIMESTAMP, "1", "Ash", 1, "soon"),
]

_LINE_FRAGMENTS = [
    *"\t\t\t\t  \xa0\x1f-+,_.0123456789éN",
    "Total",
    "Pacific",
    "Ash",
    "NP",
    "1,204",
]
_FUZZED_LINES = [
    "".join(_rng.choices(_LINE_FRAGMENTS, k=_rng.randint(0, 9))) for _ in range(1500)
]
_COUNT_STRINGS = [
    " 7 ",
    "+5",
    "-3",
    "007",
    "1_0",
    "1__0",
    "1,234",
    "12,34",
    "1.5",
    "",
    "-",
    "U",
    "9" * 19,
]
_REPORT_BODIES = {
    f"{JOB_2}/2024_week10_table1.txt": report(
        *(f"Birch\t{count}\t1\t{count}" for count in _COUNT_STRINGS),
        "\tAsh\t4\t5\t6\t7",
        "Totally New\t2",
        " Total\t3",
        "Mountain\xa0\t8",
        "mountain\t8",
        "Cedar\t",
        " \t ",
        "Ced\x85ar\t1",
        "Total\t\t9",
        "Total\t1,204",
    ),
    f"{JOB_1}/2024_week10_table1.txt": report(
        "Birch\t1", "Birch\t1", "Total\t-", end="\n"
    ),
    f"{JOB_1}/2023_week01_table01.txt": report(
        *_FUZZED_LINES, day="jANUARY 07, 2023", end="\r"
    ),
    f"{JOB_3}/2024_week47_table1.txt": report(
        "Ash\t2", "Fir\t3", day="November 23, 2024"
    )[:-2],
    f"{JOB_3}/2024_week48_table1.txt": report(
        "Ash\t2", day="November 30, 2024", name="\xa0Pox § "
    ),
    f"{JOB_3}/2023_week02_table2.txt": report(),
    f"{JOB_3}/2023_week03_table2.txt": report(end="\x0b")[:-2],
    f"{JOB_3}/2023_week04_table2.txt": b"a\nb\nc\nd\n",
    f"{JOB_3}/2023_week05_table2.txt": b"",
    f"{JOB_3}/2023_week06_table2.txt": b"\n",
    f"{JOB_3}/2023_week07_table2.txt": report("Ash\t1", day="February 30, 2024"),
    f"{JOB_3}/2023_week08_table2.txt": report("Ash\t1", day="Mar 9, 2024"),
    f"{JOB_3}/2023_week09_table2.txt": b"\n" + report("Ash\t1"),
    f"{JOB_3}/2023_week10_table_2.txt": report("Ash\t1", name="Nameless"),
    f"{JOB_3}/2023_week11_table2.TXT": report("Ash\t1"),
    "20241399_no_such_day/2023_week01_table2.txt": report("Ash\t1"),
    "table3.txt": report("Ash\t6"),
    "é job=%/table4 (1).txt": report("Ash\t6"),
}

_SECTIONS = [
    ("Overview", "old"),
    None,
    ("Overview", None),
    ("prevention", "x"),
    ("Prevention", ""),
]
SHEETS = [
    (1, 1, "Pox", [("Overview", "first"), ("How_it_Spreads", "air")]),
    (5, 1, None, [*_SECTIONS, ("Symptoms_in_Men", "N/A"), (None, "stray")]),
    (2, 2, "Flu", None),
    (3, 2, "Flu", None),
    (4, 6, " New ", []),
    (8, 6, None, [("Overview", "six")]),
    (6, 7, None, []),
    (7, 4, "Four", [("Overview", "four")]),
]

CENSUS = [
    *[("Ash", 5.0, 1.0, 1.0, 1.0, 100, 10)] * 2,
    ("Ash", 6.0, 1.0, 1.0, 2.0, 90, 20),
    ("Birch", nan, 2.0, 2.0, 4.0, -5, 40),
    ("Cedar", 9.0, inf, 4.0, 8.0, 70, 80),
    ("Elm", 1.0, 1.0, 1.0, 1.0, 50, 0),
    *[
        (state, 1.0, 2.0, 3.0, float(i), 10 + i, 100 + i // 4)
        for i, state in enumerate("ABCDEFG")
    ],
]


def make_tuning_object(disease: str, *orders) -> tuple:
    body = json.dumps({"best_params": dict(zip("pdqPDQs", orders))})
    return f"tuning_results/{disease}/{disease}_params.json", BASE_TIMESTAMP, body


def make_model_objects(
    disease: str, model_id: str, day="2024-11-23", **overrides
) -> list[tuple]:
    list_defaults = dict.fromkeys(
        ["ar", "ma", "seasonal_ar", "seasonal_ma", "history", "residuals"], []
    )
    model = {"d": 0, "seasonal_d": 0, "s": 4, **list_defaults, **overrides}
    path = f"models/model_for_{disease}/{model_id}"
    return [
        (f"{path}.model", BASE_TIMESTAMP, json.dumps(model)),
        (
            f"{path}_metadata.json",
            BASE_TIMESTAMP,
            json.dumps({"last_training_date": day}),
        ),
    ]


MODEL_STORE = [
    make_tuning_object("1", 1, 1, 1, 0, 1, 1, 52),
    make_tuning_object("2", 3, 3, 0, 2, 0, 0, 4),
    make_tuning_object("3", 0, 0, 0, 0, 1, 0, 52),
    make_tuning_object("4", 1, 1, 1.0, 0, 0, 0, 4),
    make_tuning_object("5", 1, 1, "1", 0, 0, 0, 4),
    make_tuning_object("01", 0, 0, 0, 0, 0, 0, 1),
    make_tuning_object("", True, 0, 0, 0, 0, 0, 4),
    *make_model_objects("1", "a", d=1, history=[3]),
    *make_model_objects(
        "1", "b", d=2, seasonal_d=2, s=2, ar=[0.5, -0.25], history=_random_ints(5)
    ),
    *make_model_objects(
        "01", "c", s=1, ma=[0.5], seasonal_ma=[0.3, 0.1], residuals=[1, -2.5]
    ),
    *make_model_objects("2", "d"),
    *make_model_objects("3", "e"),
    make_model_objects("3", "f")[0],
    *make_model_objects("4", "g", day="2024-2-3"),
    *make_model_objects("5", "h", d=1000),
    *make_model_objects("6", "i", ar=[None]),
    *make_model_objects("7", "j", history=["1"]),
    *make_model_objects("8", "k", history=[nan]),
    *make_model_objects("9", "l", residuals=None),
    *make_model_objects(
        "10", "m", s=999, seasonal_ar=[0.5], seasonal_d=1, history=_random_ints(1001)
    ),
    *make_model_objects("draft", "n"),
    *make_model_objects("11", ""),
    make_model_objects("12", "o")[0],
    (
        "models/model_for_12/o_metadata.json",
        BASE_TIMESTAMP,
        '{"last_training_date": "2024-11-23"} x',
    ),
]

TRAINING_RESULTS = [
    *[("a", "1", "path", BASE_TIMESTAMP, [1, 1, 0], [0, 1, 1, 52], 0.5, 1.0, 0.0)] * 2,
    ("b", "1", None, None, None, [1, None], nan, inf, 4.0),
    ("c", "1", "path", BASE_TIMESTAMP, [], [0], None, -inf, 4.0),
    ("d", "1", "path", BASE_TIMESTAMP, [1], [1], 1.0, 1.0, nan),
    ("e", "1", "path", BASE_TIMESTAMP, [1], [1], 1.0, 1.0, 9.0),
    ("x", None, "path", BASE_TIMESTAMP, [1], [1], 1.0, 1.0, 1.0),
    ("Y", "2", "path", BASE_TIMESTAMP, [1], [1], 1.0, 1.0, 1.0),
]

PREDICTIONS = [
    *[
        ("a", BASE_TIMESTAMP, LAST_SATURDAY + timedelta(weeks=h - 4), 20.5 + h, "1")
        for h in range(8)
    ]
    * 2,
    *[
        (
            _rng.choice("bcB"),
            BASE_TIMESTAMP + timedelta(hours=_rng.randint(0, 2)),
            LAST_SATURDAY + timedelta(days=_rng.choice([-21, -14, -8, -7, 0, 7, 14])),
            _rng.choice([0.0, 0.5, 1.5, -2.5, 300.25, nan, inf]),
            _rng.choice(["1", "2", "8"]),
        )
        for _ in range(150)
    ],
    ("z", BASE_TIMESTAMP, LAST_SATURDAY, nan, "1"),
    *[
        ("exact", BASE_TIMESTAMP, LAST_SATURDAY - timedelta(weeks=h), 0.0, "2")
        for h in range(2)
    ],
]

REPLY_TEXTS = [
    None,
    "",
    "null",
    "NaN",
    ' ```json\n{"SQL": "SELECT 1"}\n```\x1f',
    '```JSON\n{"SQL": "SELECT 1"}\n```',
    '{"SQL": "SELECT 1"} trailing',
    '{"SQL": "SELECT 1"}]',
    '{"SQL": "SELECT 1"}, 2',
    '{"SQL": "SELECT 1",}',
    "{'SQL': 'SELECT 1'}",
    '{"SQL": "SELECT\n1"}',
    '{"SQL": "SELECT\t1"}',
    r'{"SQL": "SELECT\n\"é\""}',
    '{"SQL": "first", "SQL": "SELECT 2"}',
    '{"SQL": "first", "SQL": null}',
    '{"SQL": "SELECT 1", "other": {"a": 1, "a": Infinity}}',
    '{"SQL": "SELECT 1", "other": {"a": 1, "a": 2}}',
    '{"SQL": 1}',
    '{"SQL": ""}',
    '{"sql": "SELECT 1"}',
    '[{"SQL": "SELECT 1"}]',
]

_SUNDAY = datetime(2024, 1, 7)
EVENTS = [
    *[(1, _SUNDAY, "case")] * 2,
    (1, _SUNDAY, "Case"),
    (1, _SUNDAY - timedelta(microseconds=1), "case"),
    (2, _SUNDAY, "case"),
    (3, None, "case"),
    (4, _SUNDAY, None),
    (5, datetime(1969, 12, 27, 23, 59), "case"),
]
