"""Small raw tables of edge-case rows. All data is synthetic and deliberately corrupted for the tests."""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskframe.sources.schemas import HOURLY_READINGS, RAW_TABLE_SCHEMAS

Record = dict[str, Any]

US = "United States"

# iata, icao, country, time zone
_AIRPORTS = [
    ("NYC", "KNYC", US, "America/New_York"),
    ("CHI", "KCHI", US, "America/Chicago"),
    ("CHI", "KCH2", US, "America/Denver"),
    ("TWN", "KNYC", US, "America/Chicago"),
    ("BIH", "KBIH", US, "\\N"),
    ("SJU", "TSJU", "Puerto Rico", "America/Puerto_Rico"),
    ("HLF", "KHLF", "Virgin Islands", "America/St_Johns"),
    ("FAR", "KFAR", US, "Pacific/Kiritimati"),
    ("PPG", "KPPG", US, "Pacific/Pago_Pago"),
    ("END", "KEND", US, "America/Phoenix"),
    ("NEW", "KNEW", US, "America/Anchorage"),
    ("NOZ", "KNOZ", US, "UTC+3"),
    ("LOW", "KLOW", US, "america/chicago"),
    ("ABB", "KABB", US, "PST"),
    ("PAD", "KPAD", US, " America/Chicago"),
    ("PAR", "LPAR", "France", "Europe/Paris"),
    ("NST", "KNST", US, "America/Chicago"),
    ("\\N", "KNIL", US, "America/Chicago"),
    ("", "", US, ""),
    (None, "\\N", "\\N", None),
]
_AIRPORT_NAMES = [
    'The "Big", Field',
    " padded ",
    "back\\slash\\",
    "two\nlines",
    "carriage\rreturn",
    "both\r\nendings",
    "Ørñé ✈",
    "#comment",
    '"',
    '""',
    '\\"',
    "\\N",
    "\\N ",
    "",
    " ",
    "\t",
    "NULL",
]

# station, icao, distance
_NEIGHBORS = [
    ("007", "KNYC", 0.0),
    ("007", "KNYC", 0.0),
    ("7", "KNYC", -0.0),
    ("008", "KNYC", 5.0),
    ("010", "KCHI", 2.0),
    ("009", "KCH2", 2.5),
    ("011", "KCHI", math.nan),
    ("001", "KCHI", None),
    ("010", "KBIH", 900.0),
    ("012", "TSJU", math.inf),
    ("013", "KHLF", 1.0),
    ("014", "KFAR", 1.0),
    ("015", "KPPG", 1.0),
    *(
        ("016", icao, 3.0)
        for icao in (
            "KEND",
            "KNEW",
            "KNOZ",
            "KLOW",
            "KABB",
            "KPAD",
            "LPAR",
            "KNIL",
            "",
            "\\N",
            None,
        )
    ),
    ("017", "KNST", math.nan),
    ("018", "knyc", 0.0),
]

# Date ranges covering a year boundary, a leap day, both DST transitions and the start of the test year.
_DATE_RANGE_STARTS = [
    "2018-12-29",
    "2019-03-08",
    "2019-11-01",
    "2020-02-27",
    "2020-12-29",
    "2021-03-12",
    "2021-11-05",
]
DAYS = [
    datetime.date.fromisoformat(start) + datetime.timedelta(day)
    for start in _DATE_RANGE_STARTS
    for day in range(6)
]

_BAD_DATES = ["2019-02-30", "2019-3-9", "", " 2019-03-09", "20190309", "２０１９-03-09"]
_BAD_TIMES = [
    "",
    "T24:00:00",
    "T10:60:00",
    "T10:00:60",
    " 10:00:00",
    "T10:00",
    "T10:00:00Z",
    "T10:00:00\n",
    "T1:00:00",
]
_EDGE_CASE_READINGS = [
    None,
    "",
    "*",
    "T",
    "VRB",
    "0.05s",
    " 7 ",
    "\t7",
    "7\n",
    "+3",
    "-0",
    "-2.7",
    "5.",
    ".5",
    "1e3",
]
_EDGE_CASE_READINGS += ["NaN", "5d", "٣", "007", "2147483648", "1 2"]
_WEATHER_TYPES = [None, "", "-RA:02 BR:1", "FZDZ", "BLSN TS", "ra", "FG FU"]


def make_flight(
    fl_date: str, flight_number: int, origin: str, dest: str, **columns: Any
) -> Record:
    """Build a raw flight record with an on-time 10:00 departure. ``columns`` overrides the defaults."""
    try:
        day = datetime.date.fromisoformat(fl_date[:10])
    except ValueError:
        day = DAYS[0]
    return {
        "fl_date": fl_date,
        "year": day.year,
        "quarter": (day.month + 2) // 3,
        "month": day.month,
        "day_of_month": day.day,
        "day_of_week": day.isoweekday(),
        "op_unique_carrier": "AA",
        "op_carrier_airline_id": 1,
        "op_carrier": "AA",
        "op_carrier_fl_num": flight_number,
        "tail_num": "N1",
        "origin": origin,
        "dest": dest,
        "crs_dep_time": 1000,
        "crs_arr_time": 1200,
        "dep_del15": 0.0,
        "dep_delay_new": 0.0,
        "cancelled": 0.0,
        "diverted": 0.0,
        "distance": 100.0,
        "distance_group": 1,
        **columns,
    }


def report(station: str, date: str, **columns: Any) -> Record:
    """Build a raw routine weather report with no readings. ``columns`` overrides the defaults."""
    return {"station": station, "date": date, "report_type": "FM-15", **columns}


def _generate_flights(rng: random.Random) -> list[Record]:
    def maybe_edge_case(
        edge_cases: Sequence[Any], default: Any, probability: float = 0.05
    ) -> Any:
        return rng.choice(edge_cases) if rng.random() < probability else default

    common_airports = [
        "NYC",
        "NYC",
        "NYC",
        "CHI",
        "CHI",
        "TWN",
        "BIH",
        "SJU",
        "HLF",
        "FAR",
        "PPG",
    ]
    edge_case_airports = [
        "NOZ",
        "LOW",
        "ABB",
        "PAR",
        "NST",
        "nyc",
        "NYC ",
        "",
        "pool",
        "\\N",
    ]
    carriers = ["AA", "AA", "AA", "BB", "aa", "É,'", "ZZ"]
    rows = []
    for flight_number in range(2500):
        day = rng.choice(DAYS)
        carrier = rng.choice(
            carriers + ["NU"] * (day.year == 2021) + ["OLD"] * (day.year == 2018)
        )
        row = make_flight(
            maybe_edge_case(
                _BAD_DATES, f"{day}{rng.choice(['', ' 00:00:00', 'x'])}", 0.02
            ),
            flight_number,
            maybe_edge_case(
                edge_case_airports + ["NEW"] * 5 * (day.year == 2021),
                rng.choice(common_airports),
            ),
            maybe_edge_case(
                edge_case_airports + ["END"] * 9, rng.choice(common_airports), 0.1
            ),
            year=day.year,
            op_carrier=carrier,
            op_carrier_airline_id=sum(carrier.encode()),
            tail_num=rng.choice([None, "", "", "", "N1", "n1", "N2", "N3", "N4"]),
            crs_dep_time=maybe_edge_case(
                [2400, -5, 2360, 1075, 0], rng.randrange(24) * 100 + rng.choice([0, 30])
            ),
            crs_arr_time=maybe_edge_case([2400, 9999], rng.randrange(24) * 100 + 15),
            dep_del15=maybe_edge_case(
                [None, 2.0, math.nan], float(rng.random() < 0.35)
            ),
            dep_delay_new=maybe_edge_case([None], 0.0),
            arr_delay=maybe_edge_case(
                [None, math.nan, math.inf, 3e9, -30.9, 29.9],
                float(rng.randrange(-40, 200)),
                0.3,
            ),
            cancelled=maybe_edge_case([1.0, 2.0], 0.0),
            diverted=maybe_edge_case([1.0], 0.0),
            crs_elapsed_time=maybe_edge_case(
                [None, math.nan], float(rng.randrange(40, 300))
            ),
            distance=maybe_edge_case([math.nan], rng.uniform(50, 2000), 0.01),
            distance_group=rng.randrange(1, 12),
        )
        rows += [row] * rng.choice([1, 1, 2, 3])
    return rows + [rows[0]] * 1000


def _generate_weather_reports(rng: random.Random) -> list[Record]:
    rows = []
    for _ in range(5000):
        day = rng.choice(DAYS) - datetime.timedelta(rng.random() < 0.1)
        time = f"T{rng.randrange(24):02}:{rng.choice(['00:00', '51:00', '59:59'])}"
        readings = {
            name: (
                rng.choice(_EDGE_CASE_READINGS)
                if rng.random() < 0.06
                else str(rng.randrange(-9, 60))
            )
            for name in HOURLY_READINGS
        }
        readings["hourly_present_weather_type"] = rng.choice(_WEATHER_TYPES)
        readings["hourly_sky_conditions"] = rng.choice(
            [None, "OVC:08 20", "BKN:07 SCT:04", "SCT:04", "CLR:00", "26"]
        )
        row = report(
            rng.choice(
                [
                    "007",
                    "007",
                    "007",
                    "7",
                    "010",
                    "010",
                    "009",
                    "012",
                    "013",
                    "014",
                    "015",
                    "016",
                    "999",
                ]
            ),
            f"{day}{rng.choice(_BAD_TIMES) if rng.random() < 0.03 else time}",
            report_type=rng.choice(["FM-15"] * 20 + ["FM-16", "FM-15 ", "SOD  "]),
            elevation=rng.choice(["10.5", "10.5", "10.5", "9.9", None]),
            name=rng.choice(["FIELD", "ÉCOLE", None]),
            **readings,
        )
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows + [report("007", "2019-02-29T10:00:00")]


def _events() -> list[Record]:
    events = [
        ("travel", "2019-01-01", "2019-01-01", 0, 1),
        ("travel", "2019-01-01", "2019-01-01", 0, 1),
        ("travel", "2019-01-01", "2019-01-01", -1, 0),
        ("travel", "2019-01-02", "2019-01-02", 0, 1),
        ("travel", "2021-01-01", "2021-01-01", 0, 1),
        ("travel", "2019-03-10", "2019-03-10", 2, 1),
        ("Travel", "2019-11-03", "2019-11-03", -2, 2),
        ("lockdown_1", "2020-02-28", "2020-12-30", 0, None),
        ("lockdown_2", "2021-03-14", "2021-03-01", 0, None),
    ]
    to_date = datetime.date.fromisoformat
    return [
        {
            "holiday": name,
            "ds": to_date(start),
            "ds_upper": to_date(end),
            "lower_window": lower,
            "upper_window": upper,
        }
        for name, start, end, lower, upper in events
    ]


def _generate_predictions(rng: random.Random) -> list[Record]:
    models = [
        name + suffix
        for name in ("lr", "rf", "gbt", "mlpc")
        for suffix in ("", "_under")
    ] + ["LR", "never"]
    return [
        {
            "row_index": index << 33,
            "model": model,
            "label": float((index % 3 == 0) != (rng.random() < 0.02)),
            "probability": (
                0.0
                if model == "never"
                else rng.choice([math.nan, 0.3, 0.5, 0.8, rng.random()])
            ),
            "prediction": float(model != "never" and rng.random() < 0.4),
        }
        for index in range(150)
        for model in models
        if rng.random() > 0.02
    ]


def generate_edge_case_tables() -> dict[str, list[Record]]:
    """Generate all six raw tables with shuffled rows. The output is deterministic."""
    rng = random.Random(7)
    airports = [
        {
            "airport_id": airport_id,
            "name": _AIRPORT_NAMES[airport_id % len(_AIRPORT_NAMES)],
            "city": rng.choice([None, *_AIRPORT_NAMES]),
            **dict(zip(("iata", "icao", "country", "tz_timezone"), fields)),
            "airport_latitude": rng.choice(
                [None, math.nan, -math.inf, 1e-300, rng.uniform(-90, 90)]
            ),
            "airport_longitude": rng.uniform(-180, 180),
            "airport_elevation": rng.choice([None, -3, 385]),
            "timezone": rng.choice(["-5", "\\N", "5.75"]),
            "source": rng.choice([None, *_AIRPORT_NAMES]),
        }
        for airport_id, fields in enumerate(_AIRPORTS)
    ]
    neighbors = [
        {
            "station_id": station,
            "neighbor_call": icao,
            "distance_to_neighbor": miles,
            "lat": rng.choice([None, 4.5]),
        }
        for station, icao, miles in _NEIGHBORS
    ]
    tables = {
        "airports": airports,
        "station_neighbors": neighbors,
        "flights": _generate_flights(rng),
        "weather_reports": _generate_weather_reports(rng),
        "calendar_events": _events(),
        "model_predictions": _generate_predictions(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_rows(path: Path, table: str, rows: Sequence[Record]) -> None:
    """Write raw table rows to a single Parquet file. Missing columns are filled with nulls."""
    path.parent.mkdir(parents=True, exist_ok=True)
    # Disable Parquet statistics: they exclude NaN, so DuckDB would assume the column contains none.
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(RAW_TABLE_SCHEMAS[table])),
        path,
        write_statistics=False,
    )


def write_tables(input_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write raw tables to ``input_dir`` and return its path."""
    for table, rows in tables.items():
        write_rows(input_dir / f"{table}.parquet", table, rows)
    return str(input_dir)
