"""Small tables covering every edge case that the inputs allow.

All data is synthetic, including the deliberately corrupted text.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.rows import (
    RUN_DATE,
    START_TIME,
    make_response_body,
    make_bronze_row,
    make_api_call,
    format_source_date,
    month,
)

TIMESTAMPS = [
    datetime(2024, 3, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 1),
    datetime(2025, 7, 1),
    datetime(2026, 1, 1),
    datetime(2026, 4, 5, 12),
]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        " ",
        "31/04/2020",
        "29/02/2021",
        "00/01/2020",
        "01/01/0000",
        "٠١/٠١/٢٠٢٠",
    ],
    *[
        "2020-02-01",
        "2020-02-30",
        "1/2/2020",
        "01/02/20",
        " 01/02/2020 ",
        "01/02/2020\n",
    ],
    *[
        "01/02/2020 10:00",
        "2020-02-01 10:00",
        "never",
        "04/11/2018",
        "29/02/2020",
        "01/01/2031",
    ],
]
EDGE_CASE_VALUES = [
    *[
        None,
        "",
        " ",
        "0,05",
        "1.234,5",
        "12.34,5",
        "1.234",
        "NaN",
        "nan",
        "-NaN",
        "+Inf",
    ],
    *[
        "-infinity",
        "1e999",
        "1.5d",
        "2F",
        " 15e-1\t",
        "1.50",
        ".5",
        "5.",
        ".",
        "0x1p3",
        "1_000",
    ],
    *["-0.0", "0", "-100", "-9999", "n/d", "1.5\xa0%", "7" * 400 + "x"],
]
EDGE_CASE_BODIES = [
    *[
        None,
        "",
        " ",
        "<html></html>",
        '{"erro":"x"}',
        '["x"]',
        "[null]",
        "null",
        "5",
        "[[]]",
    ],
    *[
        "[]",
        " [\n] ",
        "[{}]",
        '[{"data":"01/02/2026"}',
        '[{"data":"01/02/2026"}] x',
        "[][]",
    ],
    '[{"data":"01/02/2026","valor":1.50},{"valor" : -2E+1,"data":"02/02/2026"}]',
    '[{"data":"","Valor":"1","nota":{"valor":3},"situa\\u00e7\\u00e3o":[1],"ok":true}]',
    '[{"data":" a,\\"b\\"\\r\\n","valor":"\\\\"},{"data":null,"valor":""}]',
]
EDGE_CASE_FILES = [
    *[
        "",
        "\n\n",
        "\ufeff",
        "data,valor",
        "data;valor\n01/02/2020;1\n",
        "data,valor,Valor \n1,2,3",
    ],
    "\ufeff\r\n DATA , valor\r\n01/02/2020, 1 \r\n\r\n"
    + " DATA , valor\r\ndata,valor\r\n03/02/2020\r\n",
    '"valor","x, ""y""","data"\n"1,5",a,"01/02/2020"\n"",,\n7,"b,c",04/02/2020,extra\n',
    "data,valor\n2020-02-01,+1\n2020-02-02,-2\n,\n",
    "data,valor\n2020-02-30,NaN\n",
    ",Data de Referência,dataFim,% ,col_1,AçãoNova,XMLFile\n",
]
UNITS = ["pct_day", "pct_month", "index", "price", "money", "count", None]
N_SERIES = 42


def _generate_history(rng: random.Random, series_id: int) -> list[tuple[date, float]]:
    if series_id % 3 == 0:
        start_date = date(2018, 10, 20) if series_id % 2 else date(2019, 12, 1)
        days = [start_date + timedelta(n) for n in range(130)]
    else:
        days = [month(n, 2017) for n in range(0, 110, 3 if series_id % 10 == 4 else 1)]
    level, history = rng.uniform(1, 9), []
    for day in days:
        level += rng.choice([0, 0, rng.gauss(0, 0.5)])
        if rng.random() < 0.95:
            history.append((day, round(level, 2)))
    return history


def _generate_bronze(rng: random.Random) -> list[tuple]:
    histories = {
        series_id: _generate_history(rng, series_id) for series_id in range(1, N_SERIES)
    }
    random_history = [(month(n, 2017), round(rng.uniform(1, 9), 3)) for n in range(100)]
    histories |= {50 - n: random_history[10 * n : 10 * n + 22] for n in range(7)}
    histories[1] = [(day, 2.5) for day, _ in histories[1]]
    histories[2] = [(month(n, 2017), n) for n in range(60)]
    histories[5] = histories[8] = histories[7]
    histories[11] += [(date(1500, 3, 1), 1.0), (date(2101, 1, 31), 3.0)]
    histories[13] = [(date(2020, 1, 1), 0.0)]
    # Not in the catalog, so it has no benchmark: with a 1e18 outlier, a slope loses all precision.
    histories[62] = [(month(0), 1e18), *_generate_history(random.Random(1), 62)]

    rows = []
    for series_id, history in histories.items():
        for day, value in history:
            load_id = rng.randrange(len(TIMESTAMPS))
            rows.append(
                make_bronze_row(series_id, day, value, TIMESTAMPS[load_id], load_id)
            )
            while 16 < series_id < N_SERIES and rng.random() < 0.25:
                load_id = rng.randrange(len(TIMESTAMPS))
                redelivered_value = rng.choice(
                    [value, value, value + 1, rng.choice(EDGE_CASE_VALUES)]
                )
                rows.append(
                    make_bronze_row(
                        series_id, day, redelivered_value, TIMESTAMPS[load_id], load_id
                    )
                )
    rows += [
        make_bronze_row(60, raw_date, raw_value)
        for raw_date in EDGE_CASE_DATES
        for raw_value in EDGE_CASE_VALUES
    ]
    rows += [make_bronze_row(61, None, None), make_bronze_row(-1, RUN_DATE, 1)]
    rows += [rows[200]] * 2000
    rng.shuffle(rows)
    return rows


def _generate_catalog(rng: random.Random) -> list[dict]:
    parents = {n: n + 1 for n in range(1, 11)} | {11: 9, 14: 3, 17: 16, 16: 16, 19: 777}
    parents |= {20: 22, 22: 23, 23: 25, 26: 22, 28: 25, 29: 25, 31: 25}
    weights = {23: 0.0, 28: None, 29: float("nan"), 31: float("inf")}
    return [
        {
            "series_id": series_id,
            "title": rng.choice([None, " Série ", "x" * 3000]),
            "theme": rng.choice([None, "prices", "Prices", "unknown", ""]),
            "periodicity": {6: "W", 9: None, 12: "d", 41: "A"}.get(
                series_id,
                "D" if series_id % 3 == 0 else "Q" if series_id % 10 == 4 else "M",
            ),
            "unit": UNITS[series_id % len(UNITS)],
            "release_id": rng.choice([None, 1, 1, 2]),
            "benchmark_id": rng.choice(
                [None, series_id, series_id + 7, 1, 2, 23, 50, 777]
            ),
            "parent_id": parents.get(series_id),
            "weight": weights.get(series_id, rng.uniform(0.1, 2)),
            "lower_bound": rng.choice([None, 0.0, 2.5]),
            "upper_bound": rng.choice([None, None, 9.0, 2.0]),
        }
        for series_id in range(1, N_SERIES + 2)
    ]


def _generate_responses(rng: random.Random) -> list[dict]:
    def generate_valid_body() -> str:
        days = [month(n, 2016) for n in range(3, 40)] + [date(2016, 5, 20)] * 2
        values = rng.choices(["2.5", "2.50", "3", "x"], k=30)
        return make_response_body(
            *zip(map(format_source_date, rng.sample(days, 30)), values)
        )

    calls = [
        make_api_call(n, n + 1, body, minute=9000)
        for n, body in enumerate(EDGE_CASE_BODIES)
    ]
    for response_id in range(100, 500):
        end_date = RUN_DATE - timedelta(rng.choice([0, 0, 10, 25]))
        calls.append(
            make_api_call(
                response_id,
                rng.choice([1, 1, 1, 2, 30, 31, 32, 777, rng.randrange(50)]),
                rng.choice(
                    [
                        generate_valid_body(),
                        generate_valid_body(),
                        rng.choice(EDGE_CASE_BODIES),
                    ]
                ),
                minute=15 * rng.randrange(200),
                start_date=end_date - timedelta(rng.choice([3650, 3650, 9, 14, 0, -3])),
                end_date=end_date,
                status=rng.choice([200, 200, 200, 399, 400, 503, None]),
                elapsed_ms=rng.choice([None, 5, 30_000]),
            )
        )
    return calls + rng.choices(calls, k=100)


def _generate_files(rng: random.Random) -> list[tuple]:
    contents = list(EDGE_CASE_FILES)
    for _ in range(40):
        records = (
            f"{format_source_date(month(n, 2024))},{rng.choice([2.5, 4, 'x'])}"
            for n in range(30)
        )
        contents.append("\n".join(["data,valor", *records]))
    return [
        (n, rng.choice([1, 2, 99]), rng.choice(TIMESTAMPS), content)
        for n, content in enumerate(contents)
    ]


def _generate_lookups(rng: random.Random) -> list[tuple]:
    def generate_date() -> date | None:
        nearby_date = date(2019, 11, 25) + timedelta(rng.randrange(140))
        return rng.choice(
            [
                None,
                nearby_date,
                nearby_date,
                month(rng.randrange(130)),
                date.min,
                date.max,
            ]
        )

    amounts = [None, Decimal("0.00"), Decimal("-12.34"), Decimal("1000000.01")]
    series_ids = [*range(1, N_SERIES + 2), 60, 777, *[62, 21] * 10]
    return [
        (
            n,
            rng.choice(series_ids),
            generate_date(),
            generate_date(),
            rng.choice(TIMESTAMPS),
            rng.choice(amounts),
        )
        for n in range(1500)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    holidays = [
        date(2018, 11, 2),
        date(2019, 12, 25),
        date(2019, 12, 25),
        date(2020, 1, 4),
    ]
    return {
        "bronze_observations": _generate_bronze(rng),
        "series_catalog": _generate_catalog(rng),
        "api_responses": _generate_responses(rng),
        "landing_files": _generate_files(rng),
        "series_lookups": _generate_lookups(rng),
        "series_deflators": [
            (n, rng.choice([None, 1, 2, 8, n, 999])) for n in range(40)
        ],
        "holidays": [(day, f"holiday {n}") for n, day in enumerate(holidays)],
        "orders": [
            (None, 1.0),
            (START_TIME, None),
            (datetime(2020, 12, 31, 23, 59), 2.0),
            (datetime(2020, 1, 1), 5.0),
            (datetime(2021, 1, 1), float("nan")),
        ],
    }
