"""Generate a small edge-case fleet dataset. All data, including corrupt lines, is synthetic."""

import csv
import datetime
import io
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from spindlecast.schema import (
    BASE_COLUMNS,
    COLUMN_TYPES,
    PREDICTION_LOG_COLUMNS,
    SPELL_COLUMNS,
    STATE_COLUMNS,
    TELEMETRY_COLUMNS,
    COMMON_READINGS,
    COMMON_SMART_IDS,
    smart_columns,
)

HOT_SERIAL = "0000000000"
SERIALS = [
    None,
    "",
    "  ",
    " a",
    "a",
    "A",
    "007",
    "7",
    *(f"S{number}" for number in range(40)),
]
# The last two sort differently by code point than by UTF-16 code unit.
MODELS = [
    None,
    "",
    "HD1",
    "hd1",
    "HD1 ",
    'HD, 3.5"',
    "ЖД-8",
    "missing",
    "\uff21",
    "\U0001d400",
]
CAPACITIES = [None, -1, 0, 999_999_999_999, 10**12, 4 * 10**12]
FAILURE_FLAGS = [0] * 14 + [1, 1, 1, None, -1, 2]
PREDICTIONS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -5.0,
    0.0,
    90.0,
    90.01,
    180.0,
    270.0,
    360.0,
]
CELLS = ["", "", "0", "1", "1.0", "7", "1.5", "4e12", "n/a", "-1", "281474976710655"]

DAY_READINGS = smart_columns({*COMMON_SMART_IDS, 240} - {3, 188})
ARROW_TYPES = {
    "date": pa.date32(),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def write_edge_case_fleet(output_dir, seed=7, empty=False):
    """Write all seven tables as Parquet. If ``empty`` is set, write their schemas with no rows."""
    generator = _FleetGenerator(random.Random(seed))
    tables = {
        "drive_days": (_schema(TELEMETRY_COLUMNS), generator.drive_days()),
        "drive_state": (_schema(STATE_COLUMNS), generator.drive_state()),
        "scoring_day": (
            _schema(["row_id", *BASE_COLUMNS, *DAY_READINGS]),
            generator.scoring_day(),
        ),
        "failure_info": (_schema(SPELL_COLUMNS), generator.failure_info()),
        "prediction_log": (_schema(PREDICTION_LOG_COLUMNS), generator.prediction_log()),
        "submission_template": (
            _schema(["row_id", "serial_number"]).append(
                pa.field("hard_live_cost", pa.float64())
            ),
            [{"row_id": 3 * i, "serial_number": generator.serial()} for i in range(80)],
        ),
        "csv_lines": (
            pa.schema(
                {
                    "file_path": pa.string(),
                    "line_no": pa.int64(),
                    "line_text": pa.string(),
                }
            ),
            generator.csv_lines(),
        ),
    }
    for name, (schema, rows) in tables.items():
        generator.random.shuffle(rows)
        arrow_table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")


def _schema(columns):
    return pa.schema({name: ARROW_TYPES[COLUMN_TYPES[name]] for name in columns})


def _day(offset):
    """Return the date ``offset`` days after 1969-10-20, to cover negative and positive epoch days."""
    return datetime.date(1969, 10, 20) + datetime.timedelta(offset)


def _csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


class _FleetGenerator:
    def __init__(self, rng):
        self.random = rng
        self.pick = rng.choice

    def serial(self):
        return HOT_SERIAL if self.random.random() < 1 / 3 else self.pick(SERIALS)

    def drive(self, readings=()):
        normalized_values = [None, math.nan, 99.0, 100.0, 100.0]
        raw_values = [None, 0, 0, 0, 3, 2**48 - 1]
        return {
            "serial_number": self.serial(),
            "model": self.pick(MODELS),
            "capacity_bytes": self.pick(CAPACITIES),
            "failure": self.pick(FAILURE_FLAGS),
            **{
                name: self.pick(raw_values if "raw" in name else normalized_values)
                for name in readings
            },
        }

    def with_near_copies(self, rows, columns):
        """Add exact duplicates, and near-duplicates with one of ``columns`` taken from another row."""
        duplicates = []
        for row in self.random.sample(rows, len(rows) // 3):
            name = self.pick(columns)
            duplicates.append(row | {name: self.pick([row, self.pick(rows)]).get(name)})
        return rows + duplicates

    def drive_days(self):
        # Exactly 181 days are observed, so that the last one is also a snapshot day.
        offsets = [offset for offset in range(184) if offset not in (9, 10, 100)]
        rows = [self.drive(COMMON_READINGS) for _ in range(1500)]
        for row in rows:
            offset = self.pick(offsets + [0, 183] * 20)
            row["date"] = self.pick([_day(offset)] * 30 + [None])
            row["file_date"] = _day(offset + self.pick([0] * 12 + [-1, 1, 7, 8, 70]))
        fixed_date_rows = [
            self.drive()
            | {"serial_number": serial, "date": _day(n), "file_date": _day(n)}
            for serial, observed_offsets in (
                ("steady", offsets),
                ("newcomer", [183]),
                ("once", [5]),
            )
            for n in observed_offsets
        ]
        age_boundary_rows = [
            fixed_date_rows[0]
            | {"serial_number": f"ran {hours}", "failure": None, "smart_9_raw": hours}
            for hours in (17520, 17521)
        ]
        varying_columns = [
            "failure",
            "model",
            "capacity_bytes",
            "file_date",
        ] * 9 + list(COMMON_READINGS)
        return (
            self.with_near_copies(rows + fixed_date_rows, varying_columns)
            + age_boundary_rows
        )

    def drive_state(self):
        sparse_columns = ["smart_2_raw", "smart_2_normalized", "smart_240_raw"]
        rows = [
            self.drive([*COMMON_READINGS, *self.pick([[], sparse_columns])])
            | {"hard_live_cost": self.pick([None, 1, 30, 2000, 2001, 2500])}
            for _ in range(50)
        ]
        return self.with_near_copies(
            rows, ["serial_number", "smart_1_normalized", *sparse_columns]
        )

    def scoring_day(self):
        return [
            self.drive(DAY_READINGS) | {"row_id": 2 * n, "date": _day(200)}
            for n in range(90)
        ]

    def failure_info(self):
        rows = []
        for _ in range(150):
            end_offset = self.random.randrange(500)
            duration = self.pick(
                [-2, 0, 1, 5, 30, 31, 200, 400, 400, 400, self.random.randrange(99)]
            )
            dates = {
                "start_date": _day(end_offset - duration),
                "failure_date": _day(end_offset),
            }
            rows.append(self.drive() | dates | {"serial_number": self.serial() or ""})
        return self.with_near_copies(rows, ["model"])

    def prediction_log(self):
        rows = [
            self.drive()
            | {
                "predictor": self.pick(["a", "B", "b.1"]),
                "scored_on": _day(self.pick([0, 90, 300, 600])),
                "predicted_days_to_failure": self.pick(
                    PREDICTIONS + [self.random.uniform(-20, 500)] * 12
                ),
            }
            for _ in range(2500)
        ]
        return self.with_near_copies(rows, ["model", "capacity_bytes"])

    def csv_lines(self):
        files = {
            "notes.txt": ["not telemetry"],
            "a/2024-02-30.csv": self.daily_file(),
            "a/2024-03-01.CSV": self.daily_file(),
            "a/2024-03-01.csv.tmp": self.daily_file(),
            "a/x2024-03-01.csv": self.daily_file(),
            "a/part-00000.csv": self.daily_file(),
            "c/2024-03-02.csv": self.daily_file(base=BASE_COLUMNS[:-1]),
            "c/2024-03-03.csv": self.daily_file()[1:],
            "c/2024-03-04.csv": self.daily_file(base=BASE_COLUMNS[::-1]),
            "_resent/2024-03-05.csv": self.daily_file(),
            "a/.old/_older/2024-03-06.csv": self.daily_file(),
            "c/2024-03-07.csv": ["", " ", *self.daily_file()[1:]],
            "2024-03-20.csv": self.daily_file()[:1],
        }
        for site in ("a", "b [old]/q=1 +%20", "площадка"):
            for i in range(1, 13):
                files[f"{site}/2024-03-{i:02d}.csv"] = self.daily_file()
        return [
            {"file_path": path, "line_no": 3 * i + 2, "line_text": line}
            for path, lines in files.items()
            for i, line in enumerate(lines)
        ]

    def daily_file(self, base=BASE_COLUMNS):
        extra_columns = [
            "smart_2_raw",
            "smart_256_raw",
            "smart_09_raw",
            "rack, slot",
            "",
            "Failure",
        ]
        header = [
            *base,
            *self.random.sample([*COMMON_READINGS[6:12], *extra_columns], 6),
        ]
        lines = [_csv_line(header)]
        for _ in range(20):
            record = {name: self.pick(CELLS) for name in header} | {
                "date": self.pick(["2024-03-01", "2024-02-30", "", "n/a"]),
                "serial_number": self.serial(),
                "model": self.pick(MODELS[4:7] * 5 + MODELS),
                "capacity_bytes": self.pick(["4e12"] * 20 + CELLS),
                "failure": self.pick(
                    ["0"] * 12 + ["0.0", "1", "1", "1", "1.0", "", "2", "4e12"]
                ),
            }
            fields = [record[name] for name in header]
            lines.append(
                _csv_line(
                    self.pick([fields] * 12 + [fields[:4], fields[:5], fields * 2])
                )
            )
        return lines + self.random.sample(["", lines[0], lines[0], lines[1]], 2)
