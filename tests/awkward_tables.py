"""Copies the input tables and appends edge-case rows. All added rows are synthetic test data."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fanpulse import schemas

MONDAY = date(2026, 1, 5)
EARLY = datetime(2025, 9, 15)
CLOSING = datetime(2026, 1, 13, 9)
LATE = datetime(2026, 3, 20, 1, 2, 3, 900_000)
HOT_FAN = 900_000

FANS = [
    (HOT_FAN, 1, "club", 0.5, 1, 2.0),
    (900_001, None, None, None, None, None),
    (900_002, 3, "premium", nan, 2, 4.5),
    (900_003, 4, 'a,"b"', 0.1, -1, inf),
    (-7, 5, "standard", 0.1, 1, nan),
]

SIGNALS = [
    *[(HOT_FAN, 1 + n % 18, 0.3137, n % 7 / 10, 0.0, EARLY) for n in range(3000)],
    (900_001, 2, inf, 0.5, -inf, EARLY),
    (900_001, 12, -0.0, 1e9, 0.1234564, CLOSING),
    (900_002, 18, 0.2, None, nan, LATE),
    (900_003, 1, 0.25, 0.25, 0.25, LATE),
    (-7, 2_147_483_647, 0.5, 0.5, 0.5, EARLY),
    (-7, -2_147_483_648, 0.5, 0.5, 0.5, EARLY),
    (None, None, None, None, None, EARLY),
]

SNAPSHOTS = [
    *[(HOT_FAN, week, 20.0 - week, "Dormant", 2) for week in range(1, 18)],
    *[
        (900_001, week, score, "nan", 1)
        for week, score in zip(range(13, 18), (inf, 9.0, nan, -inf, nan))
    ],
    *[
        (900_002, week, score, "Cooling", -1)
        for week, score in zip((3, 4, 6, 7, 17), (140.0, 8.0, 0.0, -0.0, -3.5))
    ],
    (900_003, 16, None, "", None),
    (900_003, 17, 25.0, ' a,"b" \\ é\r\nnext ', 1),
    (-7, -4, None, None, 1),
]

# Rows for the same fan differ only in how their label is encoded.
BATCHES = [
    (900_000 + n, 900_000 + n // 2, EARLY, 800_000 + n % 3, 1, "", nan, label, nan)
    for n, label in enumerate((0, 1, 3, None, 2, 3))
]

_HEADER = "fan_id,week,engagement_score,tier,at_risk"
# Deliberately malformed CSV exports.
FILES = [
    (
        "week_17.csv",
        f"{_HEADER}\n 900000 ,17.0, 1e1 , x ,TRUE\n900000,17,9.,nan,1\n1,17.5,2,a,0\n2,17,inf,a,0\n,,,,\n",
    ),
    (
        "week_.csv",
        f'{_HEADER}\r\n\r\n9007199254740993,17,.5,"q",nan\r\n3,99999999999,1,a,0',
    ),
    ("week_16.csv", f"{_HEADER}\r\n4,17,1,a,yes\r\n,17,1,,1"),
    ("Week_17.csv", f"{_HEADER}\n1,30,1,a,1"),
    ("week_17.csv", f"{_HEADER.upper()}\n1,30,1,a,1"),
    ("week_17.csv", _HEADER),
    (
        "fans.csv",
        ",".join(schemas.FANS.names)
        + "\n900000,1,club,0.5,1,2\n900000,1,club,0.5,0,\n5,1,a,1d,1,2\n",
    ),
    (
        "metric_log.csv",
        ",".join(schemas.METRICS.names)
        + "\n1,2025-02-30,s,m,1\n1,2025-2-3,s,m,1\n1,2024-02-29,s,m,-1",
    ),
]

# Deliberately malformed feed payloads.
PAYLOADS = [
    ("event_demand", '{"events":[{"score":"0.5","popularity":1}]}'),
    ("event_demand", '{"events":[{"score":1e-1,"popularity":1},null,7]}'),
    ("event_demand", '{"events":{"score":1,"popularity":1}}'),
    ("event_demand", '{"events":null,"items":[{"views":3}]}'),
    ("event_demand", '{"events":[{"Score":1,"score":0.25,"popularity":2,"views":9}]}'),
    ("pageviews", '{"items":[{"views":1.5},{"views":2}]}'),
    ("pageviews", '{"items":[{"views":true}]}'),
    ("pageviews", '{"items":""}'),
    ("pageviews", '{"Items":[{"views":5}]}'),
    ("pageviews", '{"items":[{"views":5}]} trailing'),
    ("pageviews", '{"items":[{"views":5}]}{"items":[]}'),
    ("pageviews", "{'items':[]}"),
    ("pageviews", '[{"items":[]}]'),
    ("pageviews", "null"),
    ("pageviews", " \n{}\n"),
    (
        "search_interest",
        '{"points":[{"interest":-3},{"interest":-4},{"interest":null},{}]}',
    ),
    ("search_interest", '{"points":[{"interest":3},{"interest":[4]}]}'),
    ("search_interest", '{"points":[{"interest":"NaN"}]}'),
    ("Pageviews", '{"items":[]}'),
]

EDGE_CASE_ROWS = {
    "fans": FANS,
    "fan_signals": SIGNALS,
    "stored_snapshots": SNAPSHOTS,
    "fan_batches": BATCHES,
    "export_files": [
        (900_000 + n, "made_up", name, text) for n, (name, text) in enumerate(FILES)
    ],
    "feed_payloads": [
        (900_000 + n, 900_000 + n, MONDAY, source, CLOSING, 302, text)
        for n, (source, text) in enumerate(PAYLOADS)
    ],
    "feed_readings": [
        (900_000, "search_interest", datetime(2025, 11, 2, 23, 59, 59), -3, None, LATE),
        (900_000, "search_interest", datetime(2025, 11, 2, 23, 59, 59), -4, True, LATE),
        (900_000, "pageviews", datetime(2025, 11, 3), 2**62, False, LATE),
        (900_000, "pageviews", datetime(2025, 11, 4), 2**62, False, LATE),
        (900_001, "pageviews", datetime(2035, 1, 1), 1, False, LATE),
    ],
    "metric_log": [
        *[
            (
                900_000,
                date(2025, 9, 8 + 7 * (n % 3)),
                "pageviews",
                "pageview_count",
                0.1,
            )
            for n in range(7)
        ],
        (900_001, MONDAY, "event_demand", None, inf),
        (None, None, None, None, None),
    ],
    "renewals": [
        (HOT_FAN, 1999, "club", inf, "Dormant", -2, False),
        (HOT_FAN, 2006, "", -5.0, None, None, True),
        (HOT_FAN, 2008, "premium", nan, "Engaged", None, False),
    ],
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for name in schemas.INPUTS:
        table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        extra_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            target_dir / f"{name}.parquet",
        )
