"""Builders for small edge-case datasets. All names and corrupted lines are synthetic test data."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabflow.passengers.tables import LABELLED, SCHEMAS, UNLABELLED, table_path

NAMES = [
    "Vale, Mr. Jo",
    "VALE, Mrs. Ann (Nan Ash)",
    "Vale, the Countess. of Ash",
    'Vale, Miss. Eve "Red"',
    " Vale , Master. Tim ",
    "Oakes, Jonkheer. Piet, Jr.",
    "Oakes,Dr. Al",
    "St. Oakes, Ms. Bo",
    "Oakes, . Empty",
    "Oakes, Prof. Un Listed",
    "Oakes, Mr Nodot",
    "No Title",
    "Žižka, Mlle. Zoë",
    "𠀋𠃌, Capt. Astral",
    "ｚwide, Rev. Full",
    "Back\\slash, Don. Q\\",
    'Line\nbreak, Sir. "\\"',
    "Two,\r\nlines, La\ndy. Mme. X",
    "#Hash, mr. lower",
    "Long, Col. " + "abc, " * 400,
    ",",
    "",
]
TICKETS = [
    "GV 417",
    "gv 417",
    " GV\t417 ",
    "0200",
    "200",
    "200D",
    "9",
    "10",
    "-1.5",
    "+7",
    "1.",
    "1e3",
    "LINE",
]
TICKETS += [" ", "", "1" * 30, "١٢٣", "12 34", "7\n", " 12"]
CABINS = [
    None,
    None,
    None,
    "C24 C25",
    "F G73",
    "T",
    "U0",
    "u0",
    " B7",
    "",
    " ",
    "A" + "9" * 40 + "8",
    "𠀋1",
    "E٣",
]
PORTS = ["S", "C", "S", "C", "Q", None, "s", " ", ""]
AGES = [None, None, 0.42, 17.9, 18.0, 30.0, 30.0, 45.5, 80.0, 0.0]
FARES = [None, 0.0, 7.25, 7.25, 8.05, 30.0, 1e-5, 12345678.9, 0.1 + 0.2]

TRAIN_HEADER = ",".join(field.header for field in LABELLED.fields)
TEST_HEADER = ",".join(field.header for field in UNLABELLED.fields)
GOOD_LINE = '7,1,3,"Vale, Mr. Jo",male,22,1,0,A/5 21,7.25,,S'
# Maps each line of a 'train' file to its expected rejection reason (None if valid).
TRAIN_LINES = {
    GOOD_LINE: None,
    '"8","0","1","Vale, Miss. Eve ""Red""","female","","0","0"," 9 ","0","",""': None,
    '000000000000000009,1,2,"""",male,0.5,999999999,0,",",007.50, ,𠀋': None,
    '10,0,3,"' + 'x"",' * 5000 + '",male,,0,0,1,,,': None,
    '7,0,1,"Vale, Mr. Jo",male,,1,0,A/5 21,,B2,': None,
    GOOD_LINE + ",": "malformed",
    GOOD_LINE[:-2]: "malformed",
    GOOD_LINE[:12]: "malformed",
    GOOD_LINE.replace(",", ";"): "malformed",
    GOOD_LINE.replace('"', ""): "malformed",
    GOOD_LINE.replace('Jo"', 'Jo" '): "malformed",
    GOOD_LINE.replace("A/5", 'A"5'): "malformed",
    GOOD_LINE.replace("Jo", '"Jo"'): "malformed",
    "   ": "malformed",
    GOOD_LINE.replace("7,1,", "7,,"): "missing_value",
    GOOD_LINE.replace("A/5 21", '""'): "missing_value",
    GOOD_LINE.replace("male,22,1", "MALE,22,"): "missing_value",
    ",,,,,,,,,,,": "missing_value",
    TRAIN_HEADER: "bad_value",
    "1" * 18 + GOOD_LINE: "bad_value",
    "-" + GOOD_LINE: "bad_value",
    GOOD_LINE.replace("7,1,3", "7,01,3"): "bad_value",
    GOOD_LINE.replace("7,1,3", "7,1,4"): "bad_value",
    GOOD_LINE.replace("male", "male "): "bad_value",
    GOOD_LINE.replace("22", "22."): "bad_value",
    GOOD_LINE.replace("22", "٢٢"): "bad_value",
    GOOD_LINE.replace("22", "22\r"): "bad_value",
    GOOD_LINE.replace("22,1", "22,1234567890"): "bad_value",
    GOOD_LINE.replace("7.25", "7e1"): "bad_value",
}
START = datetime(2024, 3, 1, 23, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_passenger(passenger_id: int, **overrides) -> dict:
    """Build a passenger row from default values and the given overrides."""
    defaults = (
        passenger_id,
        0,
        3,
        "Vale, Mr. Jo",
        "male",
        30.0,
        0,
        0,
        "100",
        8.0,
        None,
        "S",
    )
    return dict(zip(LABELLED.names, defaults)) | overrides


def record(record_id: int, hours: float, passenger_id: int, **overrides) -> dict:
    """Build a feed record timestamped the given number of hours after ``START``."""
    return {
        "record_id": record_id,
        "recorded_at": START + timedelta(hours=hours),
        **make_passenger(passenger_id, **overrides),
    }


def manifest_lines(lines_by_file: dict[int, list[str | None]]) -> list[dict]:
    """Build one row per line of each file. None marks a missing line and leaves a gap in the line numbers."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
        if text is not None
    ]


def make_manifest_file(
    file_id: int, kind: str, declared_rows: int | None = None, hours: float = 0
) -> dict:
    received_at = START + timedelta(hours=hours)
    return dict(
        file_id=file_id,
        file_name="list.csv",
        kind=kind,
        declared_rows=declared_rows,
        received_at=received_at,
    )


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of the named table."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir``. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_rows(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> str:
    """Write tables with dirty text, duplicates, ties and very large IDs.

    One ID appears in both train and test, and one skewed ticket value accounts for a third of the rows.
    """
    rng = random.Random(5)
    ids = rng.sample(
        [*range(1, 200), *range(2**32, 2**32 + 50), *range(10**18 - 50, 10**18)], 230
    )

    def sample_attributes(labels: tuple = (0, 1), ports: list = PORTS) -> dict:
        choices = {
            "survived": labels,
            "pclass": (1, 2, 3),
            "full_name": NAMES,
            "sex": ("female", "male"),
            "age": AGES,
            "sibsp": (0, 0, 1, 3, 19, 2**31 - 1),
            "parch": (0, 0, 1),
            "ticket": rng.choice([["GV 417"], TICKETS, [f"T {rng.randrange(40)}"]]),
            "fare": FARES,
            "cabin": CABINS,
            "embarked": ports,
        }
        return {name: rng.choice(values) for name, values in choices.items()}

    feed = [
        record(
            record_id,
            rng.randrange(6) * 12.25,
            rng.choice([ids[0], *ids[130:]]),
            **sample_attributes((0, 1, None)),
        )
        for record_id in range(250)
    ]
    lines = manifest_lines(
        {
            1: [TRAIN_HEADER, "", *TRAIN_LINES],
            2: [
                TEST_HEADER,
                GOOD_LINE,
                GOOD_LINE.replace("7,1,", "7,"),
                GOOD_LINE.replace("7,1,", "11,"),
            ],
            3: [None, GOOD_LINE.replace("22", "23")],
            4: [
                TRAIN_HEADER,
                GOOD_LINE.replace("22", "24"),
                GOOD_LINE.replace("7,1,", "8,1,"),
            ],
            6: [
                'a,"Age",,a,"x,y"',
                "1,2,-3.5,,x",
                "-4,5,6," + ",7",
                "1" * 19 + ",,,,",
                "too,few",
            ],
            7: ['bad"header', "1"],
            8: [TRAIN_HEADER],
            2**40: ["", "1"],
        }
    )
    files = [
        (1, "train", len(TRAIN_LINES), 5),
        (2, "test", 9, 0),
        (3, "train", None, 5),
        (4, "train", 2, 1),
    ]
    return write_tables(
        data_dir,
        train_passengers=[
            make_passenger(passenger_id, **sample_attributes())
            for passenger_id in ids[:151]
        ],
        test_passengers=[
            make_passenger(passenger_id, **sample_attributes(ports=[*PORTS, "N"]))
            for passenger_id in ids[150:210]
        ],
        passenger_feed=rng.sample(feed + feed[:40] + [feed[7]] * 100, 390),
        manifest_files=[
            make_manifest_file(*entry)
            for entry in [*files, (5, "test", 0, 2), (9, "train", 3, 2)]
        ],
        manifest_lines=lines + lines[::3],
    )


def write_minimal_tables(data_dir: Path) -> str:
    """Write a dataset containing only two labelled passengers, with all optional fields null."""
    null_fields = dict.fromkeys(["age", "fare", "cabin", "embarked"])
    return write_tables(
        data_dir,
        train_passengers=[
            make_passenger(1, **null_fields),
            make_passenger(2, survived=1, **null_fields),
        ],
    )
