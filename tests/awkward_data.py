"""Small tables full of edge cases that are rare in real feeds: ties, nulls, skewed keys and malformed text.

All rows, including the corrupted lines, are synthetic.
"""

import random
import unicodedata
from datetime import date, datetime, timedelta

from thriftwatt.domain import SEGMENTS

REGIONS = [
    "Bretagne",
    "Côte-d'Aubrève",
    "Haut, Bas",
    "Haut-Bas",
    "a/b=c%20",
    "…",
    "Sans météo",
]

_REGION_LABEL_POOL = [
    *REGIONS[:3] * 8,
    *REGIONS[3:6],
    "BRETAGNE",
    "cote d aubreve",
    "HAUT BAS",
    "?",
    "",
    None,
]
_SEGMENT_LABEL_POOL = [
    *SEGMENTS * 12,
    unicodedata.normalize("NFD", SEGMENTS[0]),
    "Entreprises ",
    "",
    None,
]
_FIRST_SUNDAY = date(2020, 12, 27)
_N_WEEKS = 214

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2023",
    "2023-1-8",
    "2023-02-30",
    "08/01/2023 10:00",
    "2023-01-08T24:00:00Z",
    "2023-01-08T10:00:00 Europe/Paris",
    " 2023-01-08",
    "2023-01-08Z",
    "now",
    "2023-01-08",
    "2023-01-08T23:30-01:00",
    "2023-01-09T00:10:00+05:30",
    "2023-01-09 00:10:00.250-0330",
    "2023-01-01T00:30:00+01",
    "2024-12-30T12:00:00Z",
    "2021-01-01T12:00:00Z",
]
_EDGE_CASE_DATES = ["", "2023-02-30", "2023-1-8", "2023-01-08 00:00"]
_EDGE_CASE_NUMBERS = [
    "",
    "n/d",
    "-",
    "1 234,5",
    "1.234.5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    " 7",
    "+7",
    ",5",
    "2e1",
]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows for every table, keyed by table name."""
    rng = random.Random(7)
    return {
        "segment_weeks": _add_duplicates(rng, _generate_segment_weeks(rng)),
        "regional_weeks": _add_duplicates(rng, _generate_regional_weeks(rng)),
        "weather_obs": _add_duplicates(rng, _generate_readings(rng)),
        "segment_csv": _generate_archive(rng, _generate_segment_record),
        "regional_csv": _generate_archive(rng, _generate_regional_record),
        "weather_csv": _generate_archive(rng, _generate_weather_record),
        "supply_zones": [
            (1, "Zone Été", "Bretagne", 0, 0),
            (2, unicodedata.normalize("NFD", "Zone Été"), "Côte-d'Aubrève", 5, 0),
            (3, "", None, None, 3),
            (8, "œuf 🔌", "Sans météo", 2**31 - 1, -(2**31)),
            (9, None, "Bretagne", 0, 0),
        ],
        "zone_details": [
            (3, -5, None),
            (7, 0, []),
            *((zone_id, None, _generate_counts(rng)) for zone_id in (1, 2, 4)),
        ],
        "weather_stations": [
            (4, "2024 total", "Bretagne", 10, 10, 0),
            (2, "zone_ete", None, None, 0, 0),
            (1, "İK", "Bretagne", 10, None, 0),
            (3, None, "Bretagne", 10, 0, 0),
            (5, "_", "Bretagne", 10, -(2**31), 2**31 - 1),
        ],
        "study_regions": [(region, "R") for region in REGIONS],
        "report_requests": [
            (1, None, None),
            (2, "Bretagne", "Entreprises"),
            (3, "Côte-d'Aubrève", None),
            (4, "", ""),
            (5, "x' OR 'a'='a", None),
            (6, "${CATEGORIE}", "Entre%"),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _random_measure(rng: random.Random) -> float | None:
    return (
        rng.choice([None, 0.0, -4.0, 400.0])
        if rng.random() < 0.08
        else float(rng.randint(8, 13))
    )


def _random_publication_time(rng: random.Random, day: date) -> datetime:
    return datetime.combine(day, datetime.min.time()) + timedelta(
        days=rng.choice([4, 4, 4, 30, 400])
    )


def _random_sunday(rng: random.Random) -> date:
    return _FIRST_SUNDAY + timedelta(weeks=rng.randrange(_N_WEEKS))


def _generate_segment_weeks(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(3000):
        day = _random_sunday(rng) + timedelta(days=rng.choice([0] * 30 + [-1, 1]))
        week = rng.choice([day.isocalendar().week] * 20 + [None, 0, 54])
        end_date = day if rng.random() > 0.02 else None
        key = rng.randint(1, 4), end_date, week, rng.choice(_SEGMENT_LABEL_POOL)
        rows.append(
            (
                *key,
                _random_measure(rng),
                _random_measure(rng),
                _random_publication_time(rng, day),
            )
        )
    for _ in range(1500):
        published_at = datetime(2023, 12, 31, 23) + timedelta(
            seconds=rng.randrange(0, 7200, 5)
        )
        rows.append(
            (
                1,
                date(2023, 1, 8),
                1,
                SEGMENTS[0],
                rng.choice([1.0, 1.0, 3.0, None]),
                2.0,
                published_at,
            )
        )
    return rows


def _generate_counts(rng: random.Random) -> list[tuple | None]:
    days = [None, *(_random_sunday(rng) for _ in range(4))]
    counts = [None, -1, 0, 5, 70, 2**31 - 1]
    return [
        None,
        *(
            (rng.choice(_SEGMENT_LABEL_POOL), rng.choice(days), rng.choice(counts))
            for _ in range(30)
        ),
    ]


def _generate_regional_weeks(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(3000):
        day = _random_sunday(rng)
        year = rng.choice(
            [day.isocalendar().year] * 20 + [day.year, None, -(2**31), 2**31 - 1]
        )
        week = rng.choice([day.isocalendar().week] * 20 + [None, 0, 54])
        key = (
            rng.randint(1, 5),
            rng.choice([*_REGION_LABEL_POOL, "Sans météo"]),
            year,
            week,
        )
        rows.append(
            (
                *key,
                rng.choice(_SEGMENT_LABEL_POOL),
                _random_measure(rng),
                _random_publication_time(rng, day),
            )
        )
    hot_key = (1, "Bretagne", 2023, 1, "Entreprises")
    return rows + [
        (*hot_key, rng.randrange(800, 1300) / 100, datetime(2023, 1, 12))
        for _ in range(1500)
    ]


def _random_timestamp(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    day = _random_sunday(rng) - timedelta(days=rng.randrange(7))
    return f"{day}{rng.choice('T ')}{rng.choice(['00', '12', '23'])}:00:00{rng.choice(['', 'Z', '+01:00', '-02:00'])}"


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(4000):
        temperature = (
            rng.choice([None, -99.9, -60.0, 60.0, 280.0])
            if rng.random() < 0.1
            else rng.randint(-16, 44) / 2
        )
        received_at = datetime(2024, 1, 1) + timedelta(days=rng.randint(-3, 1) * 200)
        rows.append(
            (
                rng.randint(1, 6),
                _random_timestamp(rng),
                rng.choice(_REGION_LABEL_POOL),
                temperature,
                None,
                received_at,
            )
        )
    for second in range(2000):
        observed_at = datetime(2023, 1, 4) + timedelta(seconds=second)
        received_at = observed_at + timedelta(hours=24, seconds=second % 2)
        rows.append(
            (
                7,
                observed_at.isoformat(),
                "Bretagne",
                rng.gauss(5, 5),
                "relay",
                received_at,
            )
        )
    return rows


def _random_number_string(rng: random.Random) -> str:
    return (
        rng.choice(_EDGE_CASE_NUMBERS)
        if rng.random() < 0.2
        else f"{rng.randint(-2, 9)}{rng.choice('.,')}5"
    )


def _generate_segment_record(rng: random.Random) -> dict[str, str | None]:
    return {
        "date_fin": rng.choice(
            [str(_random_sunday(rng)), "2023-01-08"] * 6 + _EDGE_CASE_DATES
        ),
        "week": rng.choice(["1", "2", "+3", "007", "", "S4", "1.0", "3000000000"]),
        "Code zone": rng.choice(["1", "1", "2", "9", "3", "77", "", "Z"]),
        "Segment client": rng.choice([*_SEGMENT_LABEL_POOL, 'a"b', "a;b,c", " "]),
        "conso_lissee_tr_ref": _random_number_string(rng),
        "conso_lissee_tn_ref": _random_number_string(rng),
    }


def _generate_regional_record(rng: random.Random) -> dict[str, str | None]:
    return {
        "region": rng.choice(_REGION_LABEL_POOL),
        "Code zone": rng.choice(["1", "1", "5000000000", ""]),
        "annee": rng.choice(["2023", "2023", "2023", "2024", "23", ""]),
        "week": rng.choice(["1", "1", "2", "40", "S4"]),
        "categorie": rng.choice(_SEGMENT_LABEL_POOL),
        "valeur": _random_number_string(rng),
    }


def _generate_weather_record(rng: random.Random) -> dict[str, str | None]:
    return {
        "Date": rng.choice(
            [*_EDGE_CASE_TIMESTAMPS, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "region": "201",
        "region (name)": rng.choice(_REGION_LABEL_POOL),
        "Température (°C)": _random_number_string(rng),
    }


def _generate_extra_columns(rng: random.Random) -> dict[str, str]:
    return {
        "Lot `n°`.v2": rng.choice(["1", "-2147483648", "2147483648"]),
        'Note "libre"': rng.choice(
            ["", 'dit "non"; puis, oui\\', 'x"' * 20_000, "a\rb", "#"]
        ),
        "Grand": rng.choice(["9" * 38, "-" + "0" * 40 + "1"]),
        "Commentaire": rng.choice(["", " ", "12"]),
        "Provisoire": rng.choice(["TRUE", "false", ""]),
        "Quand": rng.choice(["2023-01-08", "2023-01-08 10:00:00+01:00"]),
        "Vide": "",
    }


def _generate_archive(rng: random.Random, generate_record) -> list[tuple]:
    files = {-3: ["Export indisponible", "", "Incident"], 0: ["", "\r"]}
    for file_id in range(1, 9):
        sep, line_ending = ";,"[file_id % 2], "\r" * (file_id % 3 == 0)
        records = [
            generate_record(rng) | (_generate_extra_columns(rng) if file_id > 5 else {})
            for _ in range(90)
        ]
        header = rng.sample(list(records[0]), len(records[0]))
        table = [header[1:] if file_id == 4 else header]
        for record in records if file_id != 5 else []:
            fields = [record[name] or "" for name in header]
            table.append(
                rng.choice(
                    [fields] * 20
                    + [fields[:2], [*fields, "x"], [""] * len(fields), [], header]
                )
            )
        lines = [
            sep.join(_quote_csv_field(field, sep, file_id == 7) for field in fields)
            + line_ending
            for fields in table
        ]
        files[file_id] = [""] * (file_id == 2) + [
            "\ufeff" * (file_id in (1, 7)) + lines[0],
            *lines[1:],
        ]
    rows = [
        (file_id, 3 * line_no + 1, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _quote_csv_field(field: str, sep: str, quote_all: bool) -> str:
    return (
        '"' + field.replace('"', '""') + '"'
        if quote_all or any(c in field for c in (sep, '"', "\r"))
        else field
    )
