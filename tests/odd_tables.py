"""Synthetic data for a small meter fleet, covering the edge cases that the input schemas allow.

Values are drawn from short lists so that ties, duplicates and rounding midpoints are common.
"""

import json
import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from loadledger.schemas import FEED_COLUMNS, INPUT_SCHEMAS
from tests.support import create_arrow_table, parse_timestamp, make_reading

SHARED_ID = "SM-0"
EDGE_CASE_IDS = ["sm-1", "SM-1 ", "", 'a,"b"\nc', "電-😀", "電-～"]
REGULAR_IDS = [f"SM-{number}" for number in range(1, 7)]
WATTAGES = [
    0,
    0.0005,
    0.0015,
    -0.5,
    -250,
    100.05,
    100.1,
    799.99,
    800,
    800.01,
    900,
    1000.25,
    2500,
]
VOLTAGES = [230, 230, 230, 230, 230, 230, 207, 206.999, 253, 253.001, 0, -1]

# Covers a year boundary in ISO week 53, a month boundary, the start of DST and a clock reset.
BASE_TIMESTAMPS = [
    parse_timestamp("2020-12-31 18:00"),
    parse_timestamp("2021-01-31 20:00"),
    parse_timestamp("2021-03-27 21:00"),
    parse_timestamp("2000-01-01 00:00"),
]

DEVICES = [
    (SHARED_ID, "Depot, North", "Unassigned", None),
    ("SM-1", "1 Mill Lane, North", "Flat", 2),
    ("SM-2", "Unit 2, Mill Lane,  North  ", " FLAT ", 2),
    ("SM-3", 'note "x"\nsecond line, Süd', "flat", None),
    ("SM-4", "no comma", None, None),
    ("SM-5", "nothing after, ", "", None),
    ("Sm-1", "never reports, Süd", "Shop", 0),
    ("電-😀", "2 Quay, Süd", "Shop", 0),
    ("電-～", "3 Quay, Süd", "Shop", 0),
    ("", None, "Shop", 0),
]

# Bands overlap at hours 10 and 11, hour 22 has no band, and the last two bands are empty ranges.
TARIFF_RATES = [
    ("night", -2, 7, 12.5),
    ("day", 7, 12, 22.625),
    ("day", 10, 17, 25.0),
    ("evening", 17, 22, 40.0),
    ("night", 23, 30, -1.5),
    ("old", 23, 5, 9.0),
    ("none", 7, 7, 1.0),
]
TARIFF_PLANS = [
    ("flat_b", "all", 0, 24, 20.0),
    ("flat_a", "all", 0, 25, 20.0),
    ("owl", "night", 0, 6, 5.0),
    ("owl", "day", 6, 24, 27.5),
    ("owl", "unused", 22, 3, 1.0),
    ("gap", "most", 0, 23, 1.0),
    ("twice", "all", 0, 24, 0.5),
    ("twice", "all", 0, 24, 0.5),
]
TARIFF_CHANGES = [
    (4, "evening", parse_timestamp("2020-12-31 20:00"), 45.5),
    (2, "evening", parse_timestamp("2020-12-31 20:00"), 99.0),
    (1, "night", parse_timestamp("2021-03-28 01:30"), 10.125),
    (3, "day", parse_timestamp("2021-02-01"), 30.0),
    (5, "absent", parse_timestamp("2021-01-01"), 1.0),
]

# Payload templates, including malformed and unusual ones; "%s" is the wattage placeholder.
PAYLOADS = [
    *['{"voltage":230.5,"current":1.5,"wattage":%s}'] * 12,
    ' { "wattage" : %s , "fw":"4.2", "voltage":"ovf", "diag":{"wattage":1} } ',
    '{"current":null,"voltage":[1],"wattage":%s}',
    '{"wattage":"%s"}',
    '{"Wattage":%s}',
    '{"wattage":%s',
    '{"wattage":%s} trailing',
    '{"wattage":%s},{"wattage":1}',
    '[{"wattage":%s}]',
    "{'wattage':%s}",
    "%s",
]

# Malformed CSV lines, assuming a header in the default column order.
MALFORMED_LINES = [
    "2021-04-01 10:00:00,SM-1,230,1,230",
    "2021-04-01 10:00:00,SM-1,230,1,230,0,7",
    "2021-02-30 10:00:00,SM-1,230,1,230,0",
    "0000-01-01 10:00:00,SM-1,230,1,230,0",
    "2021-04-01 24:00:00,SM-1,230,1,230,0",
    "2021-04-01T10:00:00,SM-1,230,1,230,0",
    "2021-04-01 10:00,SM-1,230,1,230,0",
    "2021-04-01 10:00:00,,230,1,230,0",
    "2021-04-01 10:00:00,SM-1, 230,1,230,0",
    "2021-04-01 10:00:00,SM-1,230,NaN,230,0",
    "2021-04-01 10:00:00,SM-1,230,1,1e999,0",
    "2021-04-01 10:00:00,SM-1,230,1,230d,0",
    "2021-04-01 10:00:00,SM-1,230,1,230,0.5",
    "2021-04-01 10:00:00,SM-1,230,1,230,99999999999",
    "2021-04-01 10:00:00,SM-1,230,1,230,",
    ",".join(FEED_COLUMNS),
    " ",
]


def _random_time(rng, minutes=(0,)):
    return rng.choice(BASE_TIMESTAMPS) + timedelta(
        hours=rng.randrange(18), minutes=rng.choice(minutes)
    )


def _random_reading(rng, device_id, timestamp):
    label = rng.choices([0, 1, 2], [20, 2, 1])[0]
    return make_reading(
        device_id, timestamp, rng.choice(WATTAGES), label, rng.choice(VOLTAGES)
    )


def _corrupt_row(rng, row):
    index = rng.randrange(len(row))
    value = (
        rng.choice([None, nan, inf, -inf]) if isinstance(row[index], float) else None
    )
    return (*row[:index], value, *row[index + 1 :])


def _generate_readings(rng):
    rows = [
        _random_reading(rng, rng.choice(REGULAR_IDS + EDGE_CASE_IDS), _random_time(rng))
        for _ in range(900)
    ]
    rows += [
        _random_reading(rng, SHARED_ID, _random_time(rng, (0, 0.005, 20, 59.99)))
        for _ in range(500)
    ]
    rows += [make_reading(SHARED_ID, "2021-01-01 03:10", 900)] * 300
    for hour in range(20 * 24):
        timestamp = parse_timestamp("2021-03-01") + timedelta(hours=hour)
        base_wattage = 900 if hour < 9 * 24 else 300
        rows.append(
            make_reading(
                "SM-1",
                timestamp,
                base_wattage + 10 * (hour % 24) + rng.choice([0, 5, 40]),
            )
        )
        if hour % 5 == 0:
            rows.append(make_reading("SM-2", timestamp, 1234.56))
    rows += [
        make_reading("SM-3", "2020-03-02 10:00", 20, voltage=210, current=0.1),
        make_reading("SM-3", "2020-03-02 11:00", 220, voltage=210, current=1.1),
        (parse_timestamp("2020-03-02 12:00"), "SM-3", 200.0, None, 200.01, 0),
    ]
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 120)] + [(None,) * 6]
    rng.shuffle(rows)
    return rows


def _generate_late_readings(rng):
    rows = [
        _random_reading(rng, rng.choice([SHARED_ID, *REGULAR_IDS]), _random_time(rng))
        for _ in range(150)
    ]
    rows += [
        make_reading("SM-2", f"2021-03-01 {hour:02d}:00", 5, 1) for hour in range(24)
    ]
    rows += [
        make_reading("SM-4", "2021-06-01", 700),
        make_reading("SM-5", "2021-07-01", 700, 1),
    ]
    rows += [_corrupt_row(rng, row) for row in rng.sample(rows, 20)]
    rng.shuffle(rows)
    return [
        (row_id, parse_timestamp("2021-04-01") + timedelta(days=rng.randrange(3)), *row)
        for row_id, row in enumerate(rows)
    ]


def _generate_file_content(rng):
    header = rng.choice(
        [
            FEED_COLUMNS,
            FEED_COLUMNS,
            FEED_COLUMNS[::-1],
            FEED_COLUMNS[:5],
            ("signal_dbm", *FEED_COLUMNS),
            ("timestamp", "device_id", "wattage"),
        ]
    )
    lines, start = [], _random_time(rng)
    for hour in range(rng.randrange(8)):
        row = _random_reading(
            rng, rng.choice(["SM-1", " sm-2 "]), start + timedelta(hours=hour)
        )
        values = dict(zip(FEED_COLUMNS, row, strict=True), signal_dbm=-70)
        lines.append(",".join(str(values[name]) for name in header))
    lines += lines[:1] + [""]
    rng.shuffle(lines)
    return rng.choice(["\n", "\r\n"]).join([",".join(header), *lines])


def _generate_feed_files(rng):
    contents = [_generate_file_content(rng) for _ in range(40)]
    contents += [None, "", "\n".join([",".join(FEED_COLUMNS), *MALFORMED_LINES])]
    rng.shuffle(contents)
    return [
        (
            file_id,
            f"gw{rng.randrange(20)}.csv",
            parse_timestamp(f"2021-04-0{rng.randint(1, 3)}"),
            content,
        )
        for file_id, content in enumerate(contents)
    ]


def _generate_meter_messages(rng):
    rows = []
    for message_id in range(600):
        sent_at = _random_time(rng, (0, 0, 15, 29.99, 45))
        delay = timedelta(seconds=rng.choice([0, 0, 0.25, -60, 3600, 7200, 7201]))
        device_id = rng.choice([SHARED_ID] * 5 + REGULAR_IDS + [None, "", "sm-1"])
        payload = rng.choice(PAYLOADS) % json.dumps(rng.choice(WATTAGES + [1000, 600]))
        payload = rng.choices([payload, None, "", "null"], [40, 1, 1, 1])[0]
        event_time = sent_at if rng.random() > 0.03 else None
        rows.append((message_id, sent_at + delay, device_id, event_time, payload))
    rows.append(
        (600, max(row[1] for row in rows) + timedelta(hours=1), None, None, None)
    )
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _generate_device_updates(rng):
    rows = []
    for update_id in range(150):
        device_id = rng.choice(
            [SHARED_ID] * 4 + ["SM-1", "SM-2", "SM-4", "SM-6", "SM-9", "sm-1"]
        )
        op = rng.choice(["add", "change", "change", "remove", "REMOVE"])
        attributes = rng.choice([DEVICES[1][1:], DEVICES[2][1:], (None, None, None)])
        rows.append((update_id, device_id, _random_time(rng, (0, 20)), op, *attributes))
    rows += rng.choices(rows, k=20)
    rng.shuffle(rows)
    return rows


def _generate_inspections(rng):
    device_ids = [SHARED_ID] * 3 + REGULAR_IDS + [None, "sm-1"]
    outcomes = ["confirmed", "cleared", "cleared", "no_access", None]
    rows = [
        (n, rng.choice(device_ids), parse_timestamp("2021-04-01"), rng.choice(outcomes))
        for n in range(20)
    ]
    return rows + rows[:3]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "readings": _generate_readings(rng),
        "late_readings": _generate_late_readings(rng),
        "feed_files": _generate_feed_files(rng),
        "meter_messages": _generate_meter_messages(rng),
        "devices": DEVICES,
        "device_updates": _generate_device_updates(rng),
        "tariff_rates": TARIFF_RATES,
        "tariff_plans": TARIFF_PLANS,
        "tariff_changes": TARIFF_CHANGES,
        "trial_readings": [(*row[:2], *row[4:]) for row in _generate_readings(rng)],
        "inspections": _generate_inspections(rng),
    }


def write_tables(tables: dict[str, list[tuple]], folder: Path) -> str:
    for name, rows in tables.items():
        table = create_arrow_table(rows, INPUT_SCHEMAS[name])
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=300)
    return str(folder)
