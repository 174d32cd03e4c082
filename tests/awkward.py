"""A small dataset of edge cases. All names and records are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.support import make_reading, reports

_MONTHS = [
    date(year, month, 1)
    for year in (2023, 2024)
    for month in range(1, 13)
    if (year, month) != (2023, 6)
]

# Name variants, coordinates and baseline temperature of the municipalities that have a station.
_STATIONS = [
    (
        ["Río Añil", "RIO ANIL", " ri\u0301o an\u0303il\t", "Río\xa0Añil"],
        ("7.0", "-73.0"),
        24,
    ),
    (["Pe\xf1a \ufb01na", "PENA FINA"], ("7.0", "-73.4"), 12),
    (["O'Hara \\ $ {x}"], ("-16.5", "179.9"), 28),
    (["Polo"], ("89.9", "10"), -3),
    (["Zeta  Doble", "Zeta Doble"], (None, "NaN"), 19),
    ([None, "", " \xa0"], ("1", "1"), 30),
]

# Municipalities without a station: midway between two, across the antimeridian, across the pole, remote, invalid coordinates.
_PLACES_WITHOUT_STATIONS = {
    "Medio": ("7.0", "-73.2"),
    "Antípoda": ("-16.5", "-179.9"),
    "Tras el Polo": ("89.8", "-170"),
    "Lejos": ("0", "0"),
    "Ωmega": (None, "4,5"),
}

_INVALID_TIMESTAMPS = [
    None,
    "",
    "sin fecha",
    "2023-02-30",
    "2023-03-05T25:00:00",
    "05/03/2023",
    "2023",
    "2023-03-05T10:00:00Z",
]
_INVALID_NUMBERS = [None, "", "NaN", "Infinity", "1e999", "21,5", "3d", "0x10"]


def _make_readings(variable: str, rng: random.Random) -> list[dict]:
    rows = []
    for station_index, (names, (lat, lon), base_temp) in enumerate(_STATIONS):
        for month in _MONTHS:
            if (variable, month) in {
                ("temp", date(2023, 9, 1)),
                ("hum", date(2024, 2, 1)),
            }:
                continue
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                baseline = {
                    "temp": base_temp + month.month % 3,
                    "prec": rng.choice([0, 0, 4]),
                    "hum": 70,
                }[variable]
                is_constant = variable == "hum" and station_index == 1
                value = (
                    70.1
                    if is_constant
                    else round(baseline + rng.random() * rng.choice([0, 3]), 1)
                )
                observed_at = datetime(
                    month.year, month.month, rng.randint(1, 28), rng.choice([0, 13])
                )
                rows.append(
                    make_reading(
                        rng.choice(names),
                        rng.choice(
                            [
                                observed_at.isoformat(),
                                f" {observed_at}.123456 ",
                                str(observed_at.date()),
                            ]
                        ),
                        value + 500 * (not is_constant and rng.random() < 0.03),
                        station_code=rng.choice(
                            [f"00{station_index}", f"01{station_index}", None]
                        ),
                        station_name=rng.choice(['La "Loma", 2', "", None]),
                        department=rng.choice(
                            ["SIERRALTA"] * 5 + ["Sierralta ", "Álvida", None]
                        ),
                        latitude=lat,
                        longitude=lon,
                        published_at=observed_at
                        + timedelta(days=rng.choice([1, 1, 1, 40, 400])),
                    )
                )
    rows += rows[:5]
    rows += [make_reading("Solo Basura", text, 5) for text in _INVALID_TIMESTAMPS]
    rows += [
        make_reading("Solo Basura", "2023-03-05", text) for text in _INVALID_NUMBERS
    ]
    # A mistyped but valid year, a month seen only with a null municipality, and a local time in a midnight DST gap.
    rows.append(make_reading("Polo", "0023-03-05", 2))
    return [
        *rows,
        make_reading(None, "2019-12-31T23:59:59", "+.5E1"),
        make_reading("Polo", "2024-09-08T00:30:00", "1."),
    ]


def _make_reports(rng: random.Random) -> list[dict]:
    coordinates = (
        {names[0]: position for names, position, _ in _STATIONS[:3]}
        | _PLACES_WITHOUT_STATIONS
        | {None: ("7", "-73")}
    )
    types = [
        "Inundación",
        " INUNDACIÓN ",
        "inundacion",
        "Caída  de\trocas",
        "Vendaval",
        "Quema",
        "Helada",
        "",
        None,
    ]
    counts = [None, "0", "3.0", "-1", " 12 ", "varias", "2.5"]
    dates = [f"{month:%Y-%m}-15" for month in _MONTHS[2:] if month.month != 8] + [
        "2023-06-02",
        "2019-12-01",
        "?",
        None,
    ]
    records = []
    for _ in range(120):
        municipality = rng.choice(list(coordinates))
        records.append(
            {
                "municipality": municipality,
                "occurred_at": rng.choice(dates),
                "incident_type": rng.choice(types),
                "authority": rng.choice(
                    ["CAS", "cdmb\xa0", "C.A.S", "CASALV", " ", None]
                ),
                "latitude": rng.choice([coordinates[municipality][0]] * 3 + [None]),
                "longitude": coordinates[municipality][1],
                "remarks": rng.choice([None, "", ' a,"b"\\\r\nc ', "\n"]),
            }
            | {
                column: rng.choice(counts)
                for column in ("families", "homes_destroyed", "injured", "dead")
            }
        )
    return reports(
        *records, *records[:3], {"municipality": "Sin Fecha", "occurred_at": "ayer"}
    )


def _make_responses() -> list[dict]:
    record = {
        "observed_at": "2023-01-05",
        "observed_value": " 4 ",
        "municipality": "Río Añil",
        "extra": {"a": [1]},
    }
    payloads = [
        json.dumps(
            [record, record, {}, {"observed_value": 2.5, "unit": "", "latitude": None}],
            indent=1,
        ),
        "[]",
        json.dumps([record, record])[:-20],
        json.dumps([record, 7]),
        json.dumps([record]) + " <!-- end -->",
        '{"error": true}',
        None,
    ]
    return [
        {
            "response_id": response_id,
            "dataset": "humidity",
            "slice_year": 2020 + min(response_id, 2),
            "fetched_at": datetime(2025, 1, 1),
            "payload": payload,
        }
        for response_id, payload in enumerate(payloads)
    ]


def _make_zones() -> list[dict]:
    columns = (
        "zone_id",
        "temp_normal",
        "prec_normal",
        "hum_normal",
        "temp_spread",
        "prec_spread",
        "hum_spread",
    )
    zones = [
        (7, 30, 10, 80, 10, 10, 10),
        (3, 30, 10, 80, 10, 10, 10),
        (5, 5, 2, 70, 1, 1, 1),
        (2, 45, 20, 90, 50, 40, 30),
        (1, float("nan"), 2, 70, 1, 1, 1),
    ]
    return [dict(zip(columns, zone)) for zone in zones]
