"""Generate a small, fully synthetic fleet dataset for tests, including deliberately corrupted text.

Values are drawn from short lists of edge cases, so ties, duplicates, nulls and exact boundaries often occur together.
"""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gaugehouse import schemas
from gaugehouse.plans.context import AS_OF
from gaugehouse.plans.readings import DEFAULT_LOOKUPS

MAX_LENGTH_NODE_ID = "s=" + "🔧" * 198
HOT_NODE_IDS = [DEFAULT_LOOKUPS["node_id"], "ns=2;s=Pump", "i=2201", "ns=3;s=a;b=c"]
NODE_IDS = [
    *HOT_NODE_IDS,
    "ns=2;s=pump",
    "",
    "s=～",
    "s=🔧",
    MAX_LENGTH_NODE_ID,
    MAX_LENGTH_NODE_ID + "  ",
    MAX_LENGTH_NODE_ID + "x",
    "system",
]
MALFORMED_IDS = [
    *(
        "ns=00002;i=0007",
        "ns=0;s=x",
        "ns=65535;i=4294967295",
        "ns=65536;i=1",
        "i=4294967296",
        "ns=123456;i=1",
        "i=85",
    ),
    *("i=12\n", "s=two\nlines", "s=", "i=", "i=-1", "i=1x", " i=1", "I=1", "ns=2;"),
    *("ns=1;ns=2;i=3", "g=é", "b==", "i=٣"),
]
DISPLAY_NAMES = [
    "OilPress",
    "oilpress",
    "OilPress ",
    "",
    None,
    "a/b",
    "two\r\nlines",
    "é",
    "é",
    "n" * 200 + "  ",
    "n" * 201,
]
STATUS_CODES = [0] * 8 + [
    0x00300000,
    0x00960400,
    0x0400,
    0x40900000,
    0x40000000,
    0x808C0001,
    0xC0000000,
    0x00310000,
    None,
]
DOUBLES = [
    *(
        0.0,
        -0.0,
        1.5,
        -181.25,
        100.0,
        0.1 + 0.2,
        1e7,
        9999999.5,
        1e15,
        999999999999999.9,
        1e-4,
        9.99999995e-5,
        2e23,
    ),
    *(
        1234567.5,
        0.00012345675,
        1.2345675e23,
        5e-324,
        1.7976931348623157e308,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ),
]
NUMERIC_STRINGS = [
    "0",
    "1",
    "1.0",
    "1.5",
    "2",
    "2.5",
    "-3",
    "50",
    "100",
    "100.5",
    "9.4E-05",
    "1.2E+03",
]
VALUE_STRINGS_BY_TYPE = {
    "Double": NUMERIC_STRINGS * 4
    + [
        "NaN",
        "-Infinity",
        "1,5",
        "1.5\n",
        " 1",
        "1e5",
        "1E+400",
        "1E-400",
        "1.",
        "",
        None,
    ],
    "Single": NUMERIC_STRINGS,
    "Boolean": ["True", "False"] * 4 + ["true", "True ", None],
    "UInt64": [
        "0",
        "5",
        "007",
        "20",
        "18446744073709551615",
        "99999999999999999999",
        "1" * 21,
        "-1",
        "5\n",
    ],
    "DateTime": [
        *(
            "2024-12-31T07:32:54",
            "2024-02-30T00:00:00",
            "0000-01-01T00:00:00",
            "0001-01-01T00:00:00",
        ),
        *(
            "2024-03-10T02:30:00",
            "2024-01-01T24:00:00",
            "2024-01-01T23:59:60",
            "2024-01-01 00:00:00",
        ),
    ],
    "String": ["null", "", None, "two\nlines", " padded ", "long " * 8000],
    "double": ["1"],
    None: ["1", None],
}
RANGES = [(0, 100), (0, 100), (0, 2), (None, 2), (1, None), (None, None), (100, 0)]

# Cutoffs, model split points, day and year boundaries, and a time in the test time zone's daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    *(AS_OF - timedelta(days=days) for days in (0, 7, 30)),
    AS_OF - timedelta(hours=1),
    *(
        datetime(2025, 1, 1),
        datetime(2025, 1, 10),
        datetime(2025, 1, 14, 18),
        datetime(2024, 12, 20),
    ),
    datetime(2024, 3, 10, 2, 30),
]


def write_table(path: Path, spec: schemas.TableSpec, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(spec.schema)), path)


def write_empty_fleet(output_dir: Path) -> None:
    for spec, _ in _FleetGenerator(0).makers():
        write_table(output_dir / f"{spec.name}.parquet", spec, [])


def write_edge_case_fleet(output_dir: Path, seed: int = 1) -> None:
    generator = _FleetGenerator(seed)
    for spec, make_rows in generator.makers():
        rows = make_rows()
        generator.shuffle(rows)
        write_table(output_dir / f"{spec.name}.parquet", spec, rows)


class _FleetGenerator(random.Random):
    def makers(self):
        return [
            (schemas.SERVERS, self.servers),
            (schemas.SERVER_OFFERS, self.server_offers),
            (schemas.NAMESPACES, self.namespaces),
            (schemas.BROWSE_REFS, self.refs),
            (schemas.NODES, self.nodes),
            (schemas.NODE_CHANGES, self.changes),
            (schemas.SAMPLES, self.samples),
            (schemas.POLLS, self.polls),
            (schemas.LIVE, self.live),
            (schemas.ARCHIVE, self.archive),
            (schemas.INCOMING_READINGS, self.offered_readings),
            (schemas.ALARMS, self.alarms),
        ]

    def time(self, base_timestamps=BOUNDARY_TIMESTAMPS) -> datetime:
        if self.random() < 0.004:
            return self.choice([datetime(1, 1, 2), datetime(9999, 12, 30)])
        offset = timedelta(
            minutes=self.randint(-12, 12), seconds=self.choice([0, 0, 0, 10, 35])
        )
        return (
            self.choice(base_timestamps)
            + offset
            + timedelta(microseconds=self.choice([0, 0, 0, 0, 1, -1]))
        )

    def or_null(self, value):
        return None if self.random() < 0.05 else value

    def flag(self):
        return self.choice([True, True, True, False, False, None])

    def ids(self, count: int, start: int = 2**33) -> list[int]:
        return self.sample(range(start, start + 2 * count), count)

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8)

    def servers(self):
        endpoints = [
            "tcp://one.example",
            "tcp://two.example",
            "tcp://spare.works.example",
            "tcp://idle.example",
        ]
        return [
            {
                "id": server_id,
                "server_name": "Works",
                "endpoint_url": endpoint,
                "is_active": is_active,
            }
            for server_id, endpoint, is_active in zip(
                (1, 2, 3, -7), endpoints, (True, True, None, False)
            )
        ]

    def server_offers(self):
        long_url = "tcp://" + "e" * 494
        endpoints = [
            "tcp://one.example",
            "TCP://one.example",
            "tcp://one.example ",
            "",
            None,
        ]
        endpoints += [long_url, long_url + " ", long_url + "x"]
        return [
            {
                "offer_id": offer_id * 1000,
                "server_name": self.choice(DISPLAY_NAMES),
                "endpoint_url": self.choice(endpoints),
                "product_name": self.choice(DISPLAY_NAMES),
                "is_active": self.flag(),
            }
            for offer_id in self.ids(60)
        ]

    def namespaces(self):
        return [
            {
                "server_id": server_id,
                "namespace_index": index,
                "namespace_uri": self.choice(["urn:a", "urn:b", "urn:c"]),
            }
            for server_id in range(1, 5)
            for index in range(4)
        ]

    def refs(self):
        folder_ids = [f"ns=2;s=Folder{index}" for index in range(7)]
        rows = []
        for server_id in range(1, 6):
            for parent_id in ["i=85", *folder_ids, "s=🔧", "s=～"]:
                child_ids = (
                    folder_ids[:4]
                    if parent_id == "i=85"
                    else [*NODE_IDS * 3, *folder_ids, "i=85"]
                )
                rows += [
                    {
                        "server_id": server_id,
                        "parent_id": parent_id,
                        "ordinal": ordinal,
                        "child_id": self.choice(child_ids),
                        "display_name": self.choice(DISPLAY_NAMES),
                        "node_class": self.choice(
                            ["Variable"] * 6 + ["Object", "variable", None, "c" * 51]
                        ),
                        "namespace_uri": self.choice(
                            [None] * 12 + ["urn:a", "urn:b", "urn:A"]
                        ),
                    }
                    for ordinal in self.sample(range(-3, 30), self.randint(3, 13))
                ]
        return self.with_repeats(rows)

    def settings(self):
        return {
            "display_name": self.choice(DISPLAY_NAMES),
            "description": self.choice(["Checked", None]),
            "is_monitored": self.flag(),
            "sampling_interval": self.choice(
                [1000, 20_000, 20_000, 2**31 - 1, 0, -1, None]
            ),
            "updated_at": self.or_null(self.time()),
        }

    def nodes(self):
        node_ids = NODE_IDS * 6 + MALFORMED_IDS
        return [
            self.settings()
            | {
                "id": registry_id,
                "server_id": self.choice([1, 1, 2, 2, 3, 4, 9, None]),
                "node_id": node_id,
                "data_type": self.choice(["Double", "double", "Int32[]", None]),
            }
            for registry_id, node_id in zip(self.ids(len(node_ids), start=1), node_ids)
        ]

    def changes(self):
        rows = [
            self.settings()
            | {
                "change_id": change_id,
                "registry_id": self.randint(1, 60),
                "changed_at": self.choice(BOUNDARY_TIMESTAMPS[:3]),
            }
            for change_id in self.ids(200)
        ]
        return self.with_repeats(rows)

    def result(self, received_ts: datetime):
        lags = [
            timedelta(0),
            timedelta(seconds=60),
            timedelta(seconds=61),
            timedelta(hours=-1),
        ]
        timestamps = [received_ts - lag for lag in lags] + [None, datetime(1601, 1, 1)]
        return {
            "type_id": self.choice([*range(17), *[10, 11] * 8, None]),
            "is_array": self.choice([False] * 6 + [True, None]),
            "v_bool": self.flag(),
            "v_int": self.choice([0, -(2**63), 7, None]),
            "v_double": self.choice(DOUBLES),
            "v_text": self.choice(["text", "", "two\nlines", None]),
            "v_time": self.choice(
                [
                    self.time(),
                    datetime(1, 1, 1),
                    datetime(1969, 12, 31, 23, 59, 59, 999999),
                    None,
                ]
            ),
            "status_code": self.choice(STATUS_CODES),
            "source_ts": self.choice(timestamps),
            "server_ts": self.choice(timestamps),
        }

    def samples(self):
        rows = []
        for sample_id in self.ids(2500):
            received_ts = self.time()
            node_id = self.choice(HOT_NODE_IDS * 3 + NODE_IDS)
            row = {
                "sample_id": sample_id,
                "server_id": self.randint(1, 4),
                "node_id": node_id,
                "received_ts": received_ts,
            }
            row |= self.result(received_ts)
            if node_id in HOT_NODE_IDS:
                row |= {
                    "type_id": 11,
                    "v_double": (
                        0.1 if node_id == "i=2201" else 1e6 + self.randint(0, 50)
                    ),
                }
            rows.append(row)
        return self.with_repeats(rows)

    def polls(self):
        rows = []
        for poll_id in self.ids(120):
            received_ts = self.choice(BOUNDARY_TIMESTAMPS)
            results = [
                self.or_null(self.result(received_ts))
                for _ in range(self.randint(0, 5))
            ]
            rows.append(
                {
                    "poll_id": poll_id,
                    "server_id": self.randint(1, 4),
                    "received_ts": received_ts,
                    "node_ids": self.choices([*NODE_IDS, None], k=self.randint(0, 5)),
                    "results": self.or_null(results),
                }
            )
        return self.with_repeats(rows)

    def reading(self):
        data_type = self.choice(["Double"] * 6 + ["Boolean", *VALUE_STRINGS_BY_TYPE])
        min_value, max_value = (
            None if limit is None else Decimal(limit) for limit in self.choice(RANGES)
        )
        return {
            "node_id": self.choice(HOT_NODE_IDS * 6 + NODE_IDS),
            "display_name": self.choice(DISPLAY_NAMES),
            "value": self.choice(VALUE_STRINGS_BY_TYPE[data_type]),
            "data_type": data_type,
            "timestamp": self.or_null(self.time()),
            "quality": self.choice(["Good", "GoodClamped", "Bad", None]),
            "server_timestamp": self.choice([None, self.time()]),
            "min_value": min_value,
            "max_value": max_value,
        }

    def live(self):
        return [self.reading() | {"id": reading_id} for reading_id in self.ids(3000)]

    def archive(self):
        timestamps = (
            self.time([*BOUNDARY_TIMESTAMPS, datetime(1970, 1, 1)]) for _ in range(800)
        )
        return [
            self.reading()
            | {
                "id": reading_id,
                "timestamp": timestamp,
                "archive_date": timestamp.date(),
            }
            for reading_id, timestamp in zip(self.ids(800), timestamps)
        ]

    def offered_readings(self):
        limits = [None] * 30 + [Decimal("999999999.999999"), Decimal(-(10**9))]
        return [
            self.reading()
            | {
                "row_id": row_id,
                "batch_id": self.randint(1, 300),
                "sent_ts": self.choice(
                    [AS_OF, *(AS_OF - timedelta(seconds=offset) for offset in (1, 2))]
                ),
                "node_id": self.choice(
                    [*NODE_IDS, *(f"i={index}" for index in range(30)), None]
                ),
                "unit_of_measure": self.choice(
                    [None] * 30 + ["u" * 50 + " ", "u" * 50 + "\t"]
                ),
                "max_value": self.choice(limits),
            }
            for row_id in self.ids(700)
        ]

    def alarms(self):
        return [
            {
                "id": alarm_id,
                "server_id": self.or_null(self.choice([1, 1, 1, 1, 2, 4, 5])),
                "source_node": self.or_null(self.choice(HOT_NODE_IDS * 2 + NODE_IDS)),
                "alarm_type": self.choice(
                    ["Limit", "Limit", "limit", None, "t" * 100 + " ", "t" * 101]
                ),
                "severity": self.choice([100, 500, 1000, None]),
                "message": "Check the line",
                "condition_name": self.or_null(
                    self.choice(["High", "High", "Low", "high", ""])
                ),
                "active_state": self.flag(),
                "acknowledged": self.flag(),
                "event_time": self.or_null(self.time()),
                "receive_time": self.or_null(self.time()),
                "retain": self.flag(),
            }
            for alarm_id in self.ids(1200)
        ]
