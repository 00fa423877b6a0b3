"""Query tests on small synthetic inputs with hand-computed results, including ties and boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from loadledger.queries.catalog import get_all_queries
from tests.odd_tables import write_tables
from tests.support import assert_same_rows, parse_timestamp, make_reading

JAN, FEB = "2021-01", "2021-02"


def jan_timestamp(day, time="08:00"):
    """Return a timestamp in January 2021. January 4 is a Monday."""
    return parse_timestamp(f"2021-01-{day:02d} {time}")


def make_flat_devices(*device_ids, occupants=1):
    return [(device_id, None, "Flat", occupants) for device_id in device_ids]


def make_message(message_id, device_id, sent_at, wattage):
    return (
        message_id,
        jan_timestamp(9),
        device_id,
        sent_at,
        f'{{"wattage":{wattage}}}',
    )


# Meter A is charged 0.5p in the night band and 0.5p across two overlapping bands with the same name.
BILLING_TABLES = {
    "tariff_rates": [
        ("night", 0, 7, 10.0),
        ("day", 7, 12, 20.0),
        ("day", 10, 22, 30.0),
        ("wrapping", 23, 5, 99.0),
    ],
    "devices": [*make_flat_devices("A"), ("B", None, " FLAT ", 1)],
    "readings": [
        make_reading("A", jan_timestamp(4, "06:00"), 50),
        make_reading("A", jan_timestamp(4, "10:00"), 10),
        make_reading("A", jan_timestamp(4, "23:00"), 1000),
        make_reading("A", jan_timestamp(4, "08:00"), 9000, is_anomaly=1),
        make_reading("A", None, 700),
        make_reading("B", "2021-02-01 07:00", 1000),
        make_reading("X", jan_timestamp(4, "23:00"), 500),
    ],
    # For both meters, plans a and b cost the same once the totals are rounded.
    "tariff_plans": [
        ("b", "all", 0, 24, 10.0),
        ("a", "all", 0, 24, 10.4),
        ("gap", "most", 0, 23, 1.0),
        *[("twice", "all", 0, 24, 1.0)] * 2,
    ],
    "tariff_changes": [
        (2, "night", jan_timestamp(4, "06:00"), 90.0),
        (1, "night", jan_timestamp(4, "06:00"), 50.0),
        (3, "day", parse_timestamp("2021-02-01 07:00:01"), 1.0),
    ],
    "late_readings": [
        (2, jan_timestamp(8), *make_reading("A", jan_timestamp(4, "06:00"), 9999)),
        (1, jan_timestamp(9), *make_reading("A", jan_timestamp(4, "06:00"), 1050)),
        (
            3,
            jan_timestamp(9),
            *make_reading("B", "2021-02-01 07:00", 1000, is_anomaly=1),
        ),
        (4, jan_timestamp(9), *make_reading("B", "2021-03-01 00:00", 50)),
    ],
}
EXPECTED_CUBE_ROWS = [
    (JAN, "night", 1, 0.05, 0.005),
    (JAN, "day", 1, 0.02, 0.005),
    (JAN, None, 1, 0.07, 0.01),
    (FEB, "day", 1, 1.0, 0.2),
    (FEB, None, 1, 1.0, 0.2),
    (None, "night", 1, 0.05, 0.005),
    (None, "day", 2, 1.02, 0.205),
    (None, None, 2, 1.07, 0.21),
]
MIDNIGHT = jan_timestamp(5, "00:00")
DEVICE_REGISTRY_TABLES = {
    "devices": make_flat_devices("A", "Ab", "aB"),
    "device_updates": [
        (2, "A", MIDNIGHT, "change", "new", "Shop", 0),
        (1, "A", MIDNIGHT, "change", "old", "House", 3),
        (3, "Ab", MIDNIGHT, "remove", None, None, None),
        (4, "N", jan_timestamp(6), "change", None, None, None),
        (5, "Z", jan_timestamp(6), "remove", None, None, None),
    ],
    "readings": [
        make_reading("A", jan_timestamp(4), 1000),
        make_reading("A", MIDNIGHT, 2000),
        make_reading("Ab", MIDNIGHT, 500),
        make_reading(" ab", jan_timestamp(4), 250),
    ],
}
# Fleet load is 400 W at both 08:00 (where A's load is the mean of two readings) and 09:00.
DEMAND_TABLES = {
    "devices": [
        ("A", "1, Docks", "Flat", 1),
        ("B", "x, y,  Docks ", "Flat", 1),
        *make_flat_devices("C"),
    ],
    "readings": [
        make_reading("A", jan_timestamp(4, "08:00"), 100),
        make_reading("A", jan_timestamp(4, "08:30"), 300),
        make_reading("B", jan_timestamp(4, "08:00"), 200),
        make_reading("B", jan_timestamp(4, "09:00"), 300),
        make_reading("C", jan_timestamp(4, "09:00"), 100),
        make_reading("A", jan_timestamp(4, "10:00"), -0.5),
    ],
    "meter_messages": [
        *[make_message(1, "A", jan_timestamp(5, "00:14:59"), 100)] * 2,
        make_message(2, "B", jan_timestamp(5, "00:15"), 300),
        make_message(4, "C", jan_timestamp(5), 7),
        make_message(3, "C", jan_timestamp(5), 8),
        make_message(5, "C", jan_timestamp(4), 9),
        make_message(6, "C", jan_timestamp(6), '"text"'),
    ],
}

EXAMPLES = {
    "monthly_bills": (
        BILLING_TABLES,
        [
            ("A", JAN, "night", 0.05, 0.01, 0.01),
            ("A", JAN, "day", 0.02, 0.01, 0.01),
            ("B", FEB, "day", 1.0, 0.2, 0.2),
        ],
    ),
    "cheapest_plan": (
        BILLING_TABLES,
        [("A", 0.01, "a", 0.11, -0.1), ("B", 0.2, "a", 0.1, 0.1)],
    ),
    "cost_cube": (
        BILLING_TABLES,
        [
            (row[0], property_type, *row[1:])
            for row in EXPECTED_CUBE_ROWS
            for property_type in ("flat", None)
        ],
    ),
    "cost_with_rate_changes": (
        BILLING_TABLES,
        [("A", JAN, 0.07, 0.05, 0.01), ("B", FEB, 1.0, 0.2, 0.2)],
    ),
    "rebill_corrections": (
        BILLING_TABLES,
        [
            ("A", JAN, 0.01, 0.11, 0.1),
            ("B", FEB, 0.2, 0.0, -0.2),
            ("B", "2021-03", 0, 0.01, 0.01),
        ],
    ),
    "unbilled_energy": (
        BILLING_TABLES,
        [
            (JAN, "billed", 2, 0.06),
            (JAN, "no_tariff", 1, 1.0),
            (JAN, "anomaly", 1, 9.0),
            (JAN, "unknown_device", 1, 0.5),
            (FEB, "billed", 1, 1.0),
            ("unknown", "incomplete", 1, 0.7),
        ],
    ),
    "stream_running_cost": (
        BILLING_TABLES,
        [
            ("A", JAN, 0.07, 0.01, jan_timestamp(4, "10:00")),
            ("B", FEB, 1.0, 0.2, parse_timestamp("2021-02-01 07:00")),
        ],
    ),
    "energy_by_property_history": (
        DEVICE_REGISTRY_TABLES,
        [
            (JAN, True, "flat", 1, 1, 1.0),
            (JAN, True, "shop", 1, 1, 2.0),
            (JAN, False, "unknown", 2, 2, 0.75),
        ],
    ),
    "register_reconciliation": (
        DEVICE_REGISTRY_TABLES,
        [
            ("A", "ok", 2, jan_timestamp(4), MIDNIGHT, None),
            ("Ab", "ok", 1, MIDNIGHT, MIDNIGHT, None),
            ("aB", "silent", 0, None, None, None),
            (" ab", "unregistered", 1, jan_timestamp(4), jan_timestamp(4), "Ab"),
        ],
    ),
    "upsert_devices": (
        DEVICE_REGISTRY_TABLES,
        [
            ("A", "new", "Shop", 0, MIDNIGHT),
            ("aB", None, "Flat", 1, None),
            ("N", None, None, None, jan_timestamp(6)),
        ],
    ),
    "fleet_daily_peak": (DEMAND_TABLES, [(date(2021, 1, 4), 8, 400.0, 2, 266.5)]),
    "peak_contribution": (
        DEMAND_TABLES,
        [
            (JAN, "A", jan_timestamp(4), 200.0, 0.5),
            (JAN, "B", jan_timestamp(4), 200.0, 0.5),
            (JAN, "C", jan_timestamp(4), 0, 0),
        ],
    ),
    "area_peak_diversity": (DEMAND_TABLES, [("Docks", JAN, 2, 400.0, 500.0, 0.8)]),
    "load_duration_curve": (
        DEMAND_TABLES,
        [
            ("flat", -100.0, 1, 1.0),
            ("flat", 100.0, 2, 5 / 6),
            ("flat", 200.0, 1, 3 / 6),
            ("flat", 300.0, 2, 2 / 6),
        ],
    ),
    "stream_area_load": (
        DEMAND_TABLES,
        [
            ("Docks", jan_timestamp(4, "23:15"), 1, 100.0, 100.0),
            ("Docks", jan_timestamp(4, "23:30"), 2, 200.0, 300.0),
            ("Docks", jan_timestamp(4, "23:45"), 2, 200.0, 300.0),
            ("Docks", jan_timestamp(5, "00:00"), 2, 200.0, 300.0),
            ("Docks", jan_timestamp(5, "00:15"), 1, 300.0, 300.0),
        ],
    ),
    "stream_latest_meter_state": (
        DEMAND_TABLES,
        [
            ("A", 1, jan_timestamp(5, "00:14:59"), jan_timestamp(9), 100.0),
            ("B", 2, jan_timestamp(5, "00:15"), jan_timestamp(9), 300.0),
            ("C", 4, jan_timestamp(5), jan_timestamp(9), 7.0),
        ],
    ),
    "dedupe_readings": (
        {
            "readings": [
                make_reading("A", jan_timestamp(4), 100, is_anomaly=1),
                *[make_reading("A", jan_timestamp(4), 300)] * 2,
                make_reading("A", jan_timestamp(4), 200, voltage=231, current=9),
            ]
        },
        [(jan_timestamp(4), "A", 231.0, 9.0, 200.0, 0, 4, 3)],
    ),
    "anomaly_kinds": (
        {
            "readings": [
                *(
                    make_reading("A", jan_timestamp(day), watts)
                    for day, watts in [(4, 100), (5, 200), (9, 900)]
                ),
                *(
                    make_reading("A", jan_timestamp(day), watts, 1)
                    for day, watts in [(6, 150), (7, 151), (10, 151)]
                ),
                make_reading("A", jan_timestamp(4, "09:00"), 5, is_anomaly=1),
                make_reading("A", jan_timestamp(8), 5, is_anomaly=2),
            ]
        },
        [
            (jan_timestamp(6), "A", 150.0, 150.0, "unknown"),
            (jan_timestamp(7), "A", 151.0, 150.0, "spike"),
            (jan_timestamp(10), "A", 151.0, 900.0, "dropout"),
            (jan_timestamp(4, "09:00"), "A", 5.0, None, "unknown"),
        ],
    ),
    "anomaly_prone_meters": (
        {
            "readings": [
                make_reading(meter, jan_timestamp(4), 1, int(meter != "C"))
                for meter in "A" * 9 + "B" * 16 + "C" * 25
            ]
        },
        [
            ("A", 9, 9, 4.5, 3.0, False),
            ("B", 16, 16, 8, 4, True),
            ("C", 25, 0, 12.5, -5.0, False),
        ],
    ),
    "anomaly_trend": (
        {
            "devices": [],
            "readings": [
                make_reading("X", jan_timestamp(day), 1, int(day == 3))
                for day in (3, 24, 25)
            ],
        },
        [
            ("unknown", 2020, 53, 1, 1, 100.0, 100.0),
            ("unknown", 2021, 3, 1, 0, 0.0, 50.0),
            ("unknown", 2021, 4, 1, 0, 0.0, 0.0),
        ],
    ),
    "top_consumers": (
        {
            "devices": make_flat_devices(*"ABCDEFGHIYZ"),
            "readings": [
                make_reading(
                    meter,
                    jan_timestamp(4),
                    {"X": 9000, "Y": 1004, "Z": 1005}.get(meter, 1000),
                )
                for meter in "ABCDEFGHIXYZ"
            ],
        },
        [
            (JAN, "flat", rank, meter, 1.01 if meter == "Z" else 1.0)
            for rank, meter in enumerate("ZABCDEFGHI", 1)
        ],
    ),
    "peer_benchmark": (
        {
            "devices": make_flat_devices(*"ABCD", occupants=None)
            + make_flat_devices("E"),
            "readings": [
                make_reading(meter, jan_timestamp(4), watts)
                for meter, watts in {
                    "A": 100.04,
                    "B": 100,
                    "C": 200.05,
                    "D": 400,
                    "E": 7,
                }.items()
            ],
        },
        [
            ("A", "flat", None, 100.0, 4, 150.05, 0.0),
            ("B", "flat", None, 100.0, 4, 150.05, 0.0),
            ("C", "flat", None, 200.1, 4, 150.05, 0.5),
            ("D", "flat", None, 400.0, 4, 150.05, 0.75),
            ("E", "flat", 1, 7.0, 1, 7.0, 0.0),
        ],
    ),
    "weekend_uplift": (
        {
            "devices": make_flat_devices(*"ABCD"),
            "readings": [
                *(
                    make_reading(meter, jan_timestamp(8), 0 if meter == "D" else 100)
                    for meter in "ABCD"
                ),
                *(
                    make_reading(
                        meter, jan_timestamp(9), {"B": 200, "C": 600}.get(meter, 100)
                    )
                    for meter in "ABCD"
                ),
            ],
        },
        [("flat", 3, 2, 3.0, 2.0)],
    ),
    "rolling_energy": (
        {
            "readings": [
                make_reading("A", jan_timestamp(day), 1000 << n)
                for n, day in enumerate([1, 7, 8, 15])
            ]
        },
        [
            ("A", date(2021, 1, 1), 1.0, 1.0, 1, None, 0),
            ("A", date(2021, 1, 7), 2.0, 3.0, 2, None, 0),
            ("A", date(2021, 1, 8), 4.0, 6.0, 2, 1.0, 1),
            ("A", date(2021, 1, 15), 8.0, 8.0, 1, 6.0, 2),
        ],
    ),
    "meter_load_profiles": (
        {
            "readings": [
                *(
                    make_reading("A", jan_timestamp(day), watts)
                    for day, watts in [(4, 100), (5, 200), (9, -5)]
                ),
                make_reading("A", jan_timestamp(4, "09:00"), 450),
            ]
        },
        [
            ("A", "Weekday", 8, 2, 150.0, 0.25),
            ("A", "Weekday", 9, 1, 450.0, 0.75),
            ("A", "Weekend", 8, 1, -5.0, None),
        ],
    ),
    "daily_collection_rate": (
        {
            "readings": [
                *(
                    make_reading("A", jan_timestamp(4, f"{hour % 24:02d}:00"), 1)
                    for hour in range(25)
                ),
                make_reading("A", jan_timestamp(6), 1, is_anomaly=1),
                make_reading("B", jan_timestamp(5), 1),
            ]
        },
        [
            (date(2021, 1, 4), 1, 1, 1, 1.0),
            (date(2021, 1, 5), 2, 1, 0, 1 / 48),
            (date(2021, 1, 6), 1, 1, 0, 1 / 24),
        ],
    ),
    "voltage_excursions": (
        {
            "readings": [
                make_reading("A", jan_timestamp(4, "23:10"), 1, voltage=206.999),
                make_reading("A", jan_timestamp(5, "00:00"), 1, voltage=0),
                *(
                    make_reading("A", jan_timestamp(5, f"0{hour}:50"), 1, voltage=volts)
                    for hour, volts in enumerate([100, 207, 200, 253, 253.001])
                ),
            ]
        },
        [
            ("A", "sag", jan_timestamp(4, "23:00"), MIDNIGHT, 2, 100.0, 206.999),
            ("A", "outage", MIDNIGHT, MIDNIGHT, 1, 0.0, 0.0),
            (
                "A",
                "sag",
                jan_timestamp(5, "02:00"),
                jan_timestamp(5, "02:00"),
                1,
                200.0,
                200.0,
            ),
            (
                "A",
                "swell",
                jan_timestamp(5, "04:00"),
                jan_timestamp(5, "04:00"),
                1,
                253.001,
                253.001,
            ),
        ],
    ),
    "power_mismatch": (
        {
            "readings": [
                make_reading("A", jan_timestamp(4), 100, voltage=210, current=0.5),
                make_reading("A", jan_timestamp(5), 100, voltage=210.002, current=0.5),
                make_reading("A", jan_timestamp(6), -2, current=0),
                make_reading("A", jan_timestamp(7), 10, voltage=110, current=0.1),
            ]
        },
        [("A", 4, 2, 0.5, jan_timestamp(5), jan_timestamp(6))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the queries needed by the selected tests concurrently and yield their futures by name."""

    def run_query(name, folder):
        return get_all_queries()[name](
            spark, write_tables(EXAMPLES[name][0], folder)
        ).toArrow()

    items = (item for item in request.session.items if item.module is request.module)
    names = [item.callspec.params["name"] for item in items]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
