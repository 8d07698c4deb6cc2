"""Small test datasets covering edge cases. All data, including malformed records, is synthetic."""

import math
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetmotion.functions.clock import DAY_US, MINUTE_US, SECOND_US, epoch_micros
from fleetmotion.schemas import CHANNELS, STANDARD_HEADER
from tests.support import HEADER, READINGS_ARROW_SCHEMA, reading

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
FILE_TABLE_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("modified_at", TIMESTAMP_TYPE),
        ("csv_text", pa.string()),
    ]
)
TABLE_SCHEMAS = {
    "readings": READINGS_ARROW_SCHEMA,
    "recordings": pa.schema(
        [
            ("recording_id", pa.int64()),
            ("file_name", pa.string()),
            ("uploaded_at", TIMESTAMP_TYPE),
        ]
    ),
    "file_manifest": pa.schema(
        [("file_name", pa.string()), ("event_type", pa.string())]
    ),
    "landing_files": FILE_TABLE_SCHEMA,
    "unified_files": FILE_TABLE_SCHEMA,
}

RANGE_START_US = epoch_micros(datetime(2019, 2, 14, 16, 52, tzinfo=UTC))
MIDNIGHT_US = epoch_micros(datetime(2019, 2, 15, tzinfo=UTC))
DST_CHANGE_US = epoch_micros(datetime(2019, 2, 17, 1, 30, tzinfo=UTC))
HOUR_US = 60 * MINUTE_US

EDGE_CASE_LABELS = ["1", "1 ", " 1", "", None, "10", "2", 'so "soft", wet', "試験"]
EDGE_CASE_LABELS += ["\U0001f69a" * 50, "x" * 51]
# Spark's built-in readers skip the first three paths and the last, and fail on the one with a colon.
EDGE_CASE_PATHS = (
    "_1.csv",
    "_depot/a_2.csv",
    ".x_3.csv",
    "a 16:52_4.csv",
    f"_ü/{'n' * 240}_5.csv",
)
UNIFIED_HEADER = ("", "event_type", "label", "timestamp", *CHANNELS)


def make_recording(
    seed: int, start_us: int, count: int, step_us: int = 50_000, **overrides: object
) -> list[dict]:
    """Generate a noisy recording. Values are binary fractions, so floating-point sums are exact."""
    rng = random.Random(seed)
    rows = []
    for index in range(count):
        signal = {
            "accel_x": 0.4 * math.sin(index / 37),
            "gyro_yaw": 0.3 * math.sin(index / 23),
        }
        values = {
            channel: round(
                (signal.get(channel, channel == "accel_z") + rng.gauss(0, 0.03)) * 2048
            )
            / 2048
            for channel in CHANNELS
        }
        for channel in CHANNELS:
            if rng.random() < 0.02:
                values[channel] = rng.choice(
                    [None, None, math.nan, math.inf, -math.inf, -0.0]
                )
        fields = {
            "recording_id": 2**40 + seed,
            "row_index": index,
            **values,
            **overrides,
        }
        rows.append(reading(start_us + index * step_us, **fields))
    return rows


def edge_case_readings() -> list[dict]:
    long_drive = make_recording(
        1, MIDNIGHT_US - 70 * SECOND_US + 1_700, 3_000, event_type="harsh_corner"
    )
    for row in long_drive[1_380:2_650]:
        row["gyro_roll"] = 0.125
    for row in long_drive[190:209]:
        row["accel_y"] = 0.5
    del long_drive[2_700:2_740], long_drive[500:503]
    rows = [
        *long_drive,
        *make_recording(
            2, RANGE_START_US - 2 * SECOND_US, 100, event_type="harsh_corner"
        ),
        *make_recording(
            3, RANGE_START_US + 58 * SECOND_US, 100, event_type="harsh_corner"
        ),
        *make_recording(
            4, RANGE_START_US + 59 * SECOND_US, 100, event_type="harsh_corner"
        ),
        *make_recording(5, -3 * SECOND_US - 1, 130),
        *make_recording(6, DST_CHANGE_US, 60),
        *make_recording(7, DST_CHANGE_US + HOUR_US, 60),
        *make_recording(8, MIDNIGHT_US + 8 * DAY_US, 90, event_type=None),
        *make_recording(
            9, MIDNIGHT_US + 8 * DAY_US, 50, event_type="Calm_" + "y" * 251
        ),
        *make_recording(
            10, MIDNIGHT_US - 3 * DAY_US, 30, step_us=7 * HOUR_US, gyro_pitch=0.25
        ),
        *make_recording(11, MIDNIGHT_US + 9 * DAY_US, 40, step_us=0),
        *(row | {"timestamp_us": None} for row in make_recording(12, 0, 20)),
        *make_recording(
            13,
            MIDNIGHT_US + 9 * DAY_US,
            45,
            event_type="mute",
            **dict.fromkeys(CHANNELS),
        ),
        *make_recording(
            14, MIDNIGHT_US + 2 * DAY_US, 30, step_us=-50_000, row_index=None
        ),
        *make_recording(
            15, MIDNIGHT_US + 3 * DAY_US, 5, accel_x=0.0, accel_y=0.0, accel_z=0.0
        ),
        *make_recording(
            16,
            MIDNIGHT_US + 3 * DAY_US,
            5,
            accel_y=-0.0,
            accel_z=-1.0,
            label="upside down",
        ),
        *make_recording(
            17, MIDNIGHT_US + 4 * DAY_US, 4, step_us=MINUTE_US, label="slow"
        ),
        *make_recording(
            18,
            MIDNIGHT_US + 4 * DAY_US + 4 * MINUTE_US + 1,
            9,
            step_us=SECOND_US,
            label="slow",
        ),
        *make_recording(
            19, RANGE_START_US - 4 * SECOND_US, 50, event_type="harsh_corner"
        ),
    ]
    for index, label in enumerate(EDGE_CASE_LABELS):
        rows += make_recording(
            20 + index, RANGE_START_US + 10 * SECOND_US, 45, label=label
        )
    rows += rows[::17]
    random.Random(0).shuffle(rows)
    return rows


def _uploads() -> list[tuple]:
    times = {
        1: MIDNIGHT_US + DAY_US,
        2: RANGE_START_US,
        3: MIDNIGHT_US - SECOND_US,
        4: MIDNIGHT_US - SECOND_US,
    }
    times |= {
        5: RANGE_START_US,
        6: DST_CHANGE_US + HOUR_US,
        8: MIDNIGHT_US + 8 * DAY_US + HOUR_US,
        10: MIDNIGHT_US,
    }
    times |= dict.fromkeys(range(20, 29), RANGE_START_US + HOUR_US) | {
        12: RANGE_START_US,
        99: MIDNIGHT_US,
    }
    file_names = {4: "run_3.csv", 21: "run_1.csv", 99: "run_22.csv"}
    return [
        (2**40 + seed, file_names.get(seed, f"run_{seed}.csv"), uploaded_at)
        for seed, uploaded_at in times.items()
    ]


def csv_text(
    rows: list[dict], header: tuple[str, ...] = STANDARD_HEADER, end: str = "\n"
) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"' if "," in text or '"' in text else text
        )

    source_columns = [
        {"": "row_index", "timestamp": "timestamp_us"}.get(name, name)
        for name in header
    ]
    lines = [
        header,
        *([format_field(row.get(name, 7)) for name in source_columns] for row in rows),
    ]
    return "".join(",".join(line) + end for line in lines)


MALFORMED_LINES = "\n".join(
    [
        "logger restarted",
        "",
        HEADER,
        f"1,{RANGE_START_US},0.5",
        f"2,{RANGE_START_US + 1},1,2,3,4,5,6,0,surplus",
        f"#OVF,{RANGE_START_US + 2},1f,0x1p3,1e999,NaN,Inf,n/a,0",
        f'4,"{RANGE_START_US + 3}","+.5",1.,-2.5E-1, 1,--,0.1.5,""',
        "5,1.0,0,0,0,0,0,0,0",
        "6,99999999999999999999,0,0,0,0,0,0,0",
        f"7,{RANGE_START_US + 4},0,0,0,0,0,0,",
        f"8,{RANGE_START_US + 5},0,0,0,0,0,0,back\\slash",
        ",,,,,,,,",
    ]
)


def _landing_files() -> list[tuple]:
    reordered_header = ("label", "gyro_yaw", "timestamp", *CHANNELS[:5], "temp", "temp")
    labelled_rows = [
        row
        for n, label in enumerate(EDGE_CASE_LABELS)
        for row in make_recording(n, RANGE_START_US, 25, label=label)
    ]
    csv_by_path = {
        "harsh_stop_1.csv": csv_text(
            make_recording(40, MIDNIGHT_US - 3 * SECOND_US, 120)
        ),
        "depot_1/week_2/harsh_stop_2.csv": csv_text(
            make_recording(41, RANGE_START_US, 70), end="\r\n"
        ),
        "retry/harsh_stop_1.csv": csv_text(
            make_recording(42, MIDNIGHT_US + 2_500_000, 50)
        ).rstrip(),
        "a+b/calm stop+50%25_3.csv": "\n\r\n" + csv_text(labelled_rows),
        "plain.csv": csv_text(make_recording(43, -SECOND_US, 30)),
        "süd [1]/calm_süd#{a,b}?*_5.csv": csv_text(
            make_recording(52, RANGE_START_US, 30)
        ),
        "quoted_0001.csv": '"","timestamp"'
        + csv_text(make_recording(44, RANGE_START_US, 30))[10:],
        "damaged_1234567890123456789.csv": f"{HEADER}\n{MALFORMED_LINES}",
        "extra_x.csv": csv_text(
            make_recording(45, RANGE_START_US, 30), ("seq", *STANDARD_HEADER)
        )
        + MALFORMED_LINES,
        "day=1/reordered_4.csv": csv_text(labelled_rows[170:230], reordered_header),
        "twice_5.csv": csv_text(make_recording(46, RANGE_START_US, 9)).replace(
            "label", "label,accel_x", 1
        ),
        "short_6.csv": csv_text(
            make_recording(47, RANGE_START_US, 9), STANDARD_HEADER[:-2]
        ),
        "header_7.csv": HEADER,
        "drifted_header_8.csv": f"{HEADER},temp\n",
        "blank_9.csv": "\n\n",
        "run_2.csv": "",
        "run_3.csv": csv_text(make_recording(48, RANGE_START_US, 9)),
        "old/run_1.csv": csv_text(make_recording(49, RANGE_START_US + 9 * DAY_US, 9)),
        "backup_1.csv.bak": csv_text(make_recording(50, RANGE_START_US, 9)),
        "upper_1.CSV": csv_text(make_recording(51, RANGE_START_US, 9)),
        "marked_1.csv": "\ufeff"
        + csv_text(make_recording(53, RANGE_START_US, 30, label="a\rb"))
        + "   \n",
        **{
            path: csv_text(make_recording(60 + n, RANGE_START_US, 25))
            for n, path in enumerate(EDGE_CASE_PATHS)
        },
    }
    modified_times = {
        "run_3.csv": MIDNIGHT_US - SECOND_US,
        "plain.csv": RANGE_START_US - 20 * DAY_US,
    }
    return [
        (path, modified_times.get(path, RANGE_START_US + index % 5 * HOUR_US), text)
        for index, (path, text) in enumerate(csv_by_path.items())
    ]


def _unified_files() -> list[tuple]:
    rows = edge_case_readings()
    csv_contents = [csv_text(rows[:700], UNIFIED_HEADER), "", ",".join(UNIFIED_HEADER)]
    csv_contents += [
        "\n" + csv_text(rows[650:1_200], UNIFIED_HEADER, "\r\n") + MALFORMED_LINES
    ]
    csv_by_name = {f"unified-{n}.csv": text for n, text in enumerate(csv_contents)}
    for n, name in enumerate(["_export", ".export.csv", "export 16:52.csv"]):
        csv_by_name[name] = "\ufeff" + csv_text(
            make_recording(70 + n, RANGE_START_US, 25, label="a\rb"), UNIFIED_HEADER
        )
    return [
        (name, RANGE_START_US - n * 9 * DAY_US, text)
        for n, (name, text) in enumerate(csv_by_name.items())
    ]


def write_tables(folder: Path, rows_by_table: dict[str, list]) -> str:
    for name, schema in TABLE_SCHEMAS.items():
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def write_edge_case_tables(folder: Path) -> str:
    manifest = {
        "harsh_stop_1.csv": "harsh_stop",
        "calm stop+50%25_3.csv": ' calm, "soft" ',
        "backup_1.csv.bak": "backup",
        "damaged_1234567890123456789.csv": "",
        "extra_x.csv": "Extra",
        "run_3.csv": "run",
        "never_sent_1.csv": "never_sent",
        "marked_1.csv": "marked",
        **{path.rpartition("/")[2]: "unusual" for path in EDGE_CASE_PATHS},
    }
    rows_by_table = {
        "readings": edge_case_readings(),
        "recordings": _uploads(),
        "file_manifest": list(manifest.items()),
        "landing_files": _landing_files(),
        "unified_files": _unified_files(),
    }
    return write_tables(folder, rows_by_table)


def _baseline_readings() -> list[dict]:
    rows_with_gaps = make_recording(2, RANGE_START_US, 61, label="1")[::2]
    return (
        make_recording(1, RANGE_START_US, 200)
        + rows_with_gaps
        + make_recording(3, RANGE_START_US, 30, label="1")
    )


def write_baseline_tables(folder: Path) -> str:
    """Write a baseline dataset of three typical recordings."""
    return write_tables(
        folder, {"readings": _baseline_readings(), "recordings": _uploads()}
    )


def write_extreme_tables(folder: Path) -> str:
    """Write the baseline dataset plus readings at the numeric limits of the column types."""
    rows = _baseline_readings()
    for extreme_int in (
        2**63 - 1,
        2**63 - 2,
        -(2**63),
        1 - 2**63,
        RANGE_START_US * 1_000,
    ):
        rows.append(reading(extreme_int, recording_id=extreme_int))
        rows.append(
            rows[0]
            | {"timestamp_us": extreme_int, "row_index": extreme_int, "accel_x": -1.0}
        )
    for second, value in enumerate([1.7e308, -1.7e308, 1e200, 5e-324, 1.0]):
        rows.append(
            reading(
                RANGE_START_US + second * SECOND_US, **dict.fromkeys(CHANNELS, value)
            )
        )
    return write_tables(folder, {"readings": rows, "recordings": _uploads()})


def write_empty_tables(folder: Path) -> str:
    return write_tables(folder, {})
