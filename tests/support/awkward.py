"""Generate a small dataset in which nearly every row is an edge case.

Cells are sampled from short lists of edge-case values, so key collisions, ties and duplicates are
common. The data is skewed: one person, one event and one institution each appear in about a third
of the rows. All data is synthetic, including the NPIs and the deliberately malformed text.
"""

import hashlib
import random
from datetime import date
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq

from rosterloom import schema
from rosterloom.sources.dataset import STORED_NAMES
from tests.support.compare import run_statement
from tests.support.rosters import GOLDEN_ROWS, RAW_ARROW_SCHEMA, utc
from tests.support.workbooks import build_roster_workbook

_CELL_VALUES = {
    "hcp_full_name": [
        *(
            "Ann A Lee",
            "AN NA LEE",
            "Ann Lee",
            "Ann  Lee",
            " Ann Lee",
            "Ann Lee ",
            "Ann\xa0Lee",
        ),
        *(
            "Anne Lee",
            "Ann Le",
            "Ravi",
            "Ravi Ravi",
            "Dr. José O'Neil, MD",
            "Jose\u0301 O'Neil",
        ),
        *("Иван Петров", " ", "-", "A\tB \u2009C\u3000", "Bo Li", "Bo Lu", "Zed 9"),
    ],
    "hcp_dedup": [None] * 12 + ["2", "2.0", "2.0\n", "NaN", "B", "b"],
    "credential": ["MD", " md\t", "MD, PhD", "none", "NONE", " ", "\x1f"],
    "specialty": [
        *(
            "Oncology",
            "oncology, and Oncology",
            "and hand surgery,, urology and",
            "and",
            ",",
        ),
        *(
            "and and",
            "and and and",
            "Head and Neck",
            "and\xa0x",
            "\u3000Urology\n",
            "a|b",
        ),
    ],
    "institution": [
        *(
            "Lakeside Clinic",
            "LAKESIDE CLINIC",
            "Lakeside Clinic ",
            "Lakesdie Clinic",
            " ",
        ),
        *("Lakesdie Clinik", "Lakeside", "Rive", "Rivé", "🏥 Rive", "Rive P"),
    ],
    "city": ["Paris", " paris ", "aris", "none", " "],
    "state": [None, "IDF", "None", "\xa0"],
    "country": ["France", "FRANCE\n", "Österreich", " "],
    "role": ["Speaker", "SPEAKER", "Speaker ", "Co-Chair", "chair", " "],
    "topic": ["Lung", " lung", "nan", "Skin", "\t"],
    "cme_name": ["Forum", "FORUM", "Fo rum", "Forum Lung", "NaN", " ", "e Forum"],
    "year": [
        *map(str, [*range(2019, 2027), 2024, 2025, 1000, 9999]),
        *("2021.0", "2021 ", "2021\n", "2021-22", "TBD", "None", "0999", "２０２１"),
    ],
    "sponsor": [
        *("Acme", "ACME ", "Acm", "nan", " ", "B.o+ (x)", "Zeta", "Émile", "Eta", "a"),
        *("s" * 255, "s" * 256, "😀" * 255),
    ],
    "disclosures": [
        *(
            "Consultant: Acme, Zeta; Stock: acme",
            "CONSULTANT: acme,ACME;consultant :acme",
            "none",
        ),
        *(
            ": Acme",
            "Grant:",
            "Grant: a:b, ,c;;",
            "Fees from b.o+ (x) and émile",
            " ",
            "s" * 300,
        ),
    ],
    "source_link": ["https://example.org/e1", "https://example.org/E1", " "],
    "email": [
        *(
            "lee@example.org",
            " Lee@Example.org\n",
            "desk@example.org",
            "None",
            " ",
            "a@b",
            "@b.c",
        ),
        *("a@.b", "a@b.", "a@..b", "a@b@c.d", "a b@c.d", "a@b.c\xa0d"),
    ],
    "bio": [None, "Treats lungs.", " TREATS LUNGS. ", "none", " ", "42", "ü" * 33_000],
    "npi": [None] * 30
    + [
        "1234567893",
        " 1234567893.0",
        "1234567893.0.0",
        "9999999995",
        "1234567890",
        "123",
        " ",
    ],
    "source_for_hcp_affliation_or_bio": [
        None,
        "https://example.org/p1",
        "https://example.org/p2",
    ],
    "notes": [None, "checked"],
    "prof_or_assoc_prof_etc": ["Professor"],
    "completed_by": ["kim", "Kim", " "],
    "source_link_for_hcp_affiliation_and_bio": [],
}

_HOT_KEYS = [
    {"hcp_full_name": "Faculty TBA", "hcp_dedup": None},
    {"cme_name": "Congress", "sponsor": "Acme", "topic": "Lung", "year": "2024"},
    {"institution": "Big Centre", "city": "Paris", "state": None, "country": "France"},
]

_FILES = {
    "raw/a/1.xlsx": utc(2025, 3, 31, 23, 59, 59, 999_999),
    "raw/a/2.xlsx": utc(2025, 4, 1),
    "raw/a/old/3.xlsx": utc(2025, 1, 31, 13),
    "raw/b/Ａ.xlsx": utc(2025, 12, 31, 23),
    "raw/b/😀.xlsx": utc(2025, 12, 31, 23),
    "loose.xlsx": utc(2025, 1, 1),
}

_CONFIGS = [
    ("raw/a", "cme", "oncology"),
    ("raw/a", "cme", "oncology"),
    ("raw/a", "CME", "Oncology"),
    ("raw/b", "Web", "x" * 256),
    ("raw", "cme", "hematology"),
    ("", "cme", "cardiology"),
]

_STATEMENT_BY_TABLE = {
    schema.EVENTS: "conform_schema",
    schema.PROFILES: "profile_table",
    schema.INSTITUTIONS: "institution_table",
    schema.MEMBERSHIPS: "membership_table",
    schema.AFFILIATIONS: "affiliation_table",
    schema.CONTACTS: "contact_table",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_data_folder(folder, row_count, seed=7):
    """Write all test tables to ``folder``. If ``row_count`` is 0, every table is empty."""
    rng = random.Random(seed)

    def write_table(name, rows, columns):
        table = pa.Table.from_pylist(rows if row_count else [], pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=100)

    write_table("roster_rows", _generate_raw_rows(rng, row_count), RAW_ARROW_SCHEMA)
    for table, name in STORED_NAMES.items():
        fresh_rows = sorted(
            run_statement(folder, _STATEMENT_BY_TABLE[table]), key=itemgetter(table.key)
        )
        stale_rows = [
            _make_stale_row(rng, table, row) for row in fresh_rows if rng.random() < 0.8
        ]
        write_table(
            name,
            stale_rows,
            {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()},
        )

    raw_rows = _generate_raw_rows(rng, row_count)
    write_table("roster_rows", raw_rows, RAW_ARROW_SCHEMA)
    write_table("legacy_rows", *_generate_legacy_rows(rng, raw_rows[:40]))
    write_table("match_labels", *_generate_match_labels(rng, raw_rows))
    config_columns = ["folder_path", "source_name", "therapeutic_area"]
    configs = [dict(zip(config_columns, config)) for config in _CONFIGS]
    write_table("load_configs", configs, dict.fromkeys(config_columns, pa.string()))
    contents = {
        "a.xlsx": build_roster_workbook(GOLDEN_ROWS),
        "empty.xlsx": b"",
        "note.txt": b"see mail",
    }
    workbooks = [
        {
            "file_path": name,
            "modified_at": utc(2025, 12, 31, 15, 59),
            "file_bytes": data,
        }
        for name, data in contents.items()
    ]
    file_columns = {"file_path": pa.string(), "modified_at": pa.timestamp("us", "UTC")}
    for name in ("workbook_files", "delivery_files"):
        write_table(name, workbooks, file_columns | {"file_bytes": pa.binary()})
    return str(folder)


def _generate_raw_rows(rng, row_count):
    rows = []
    for row_no in rng.sample(range(1, row_count + 1), row_count):
        row = {
            name: rng.choice([*values, None, ""])
            for name, values in _CELL_VALUES.items()
        }
        for hot_key in _HOT_KEYS:
            row |= hot_key if rng.random() < 1 / 3 else {}
        random_value = rng.random()
        if random_value < 0.03:
            row = {"city": "", "notes": "only a note"}
        elif random_value < 0.08:
            row |= dict.fromkeys(["cme_name", "sponsor", "topic", "year"])
        elif random_value < 0.25 and rows:
            row = rng.choice(rows) | {"notes": row["notes"]}
        path = rng.choice(list(_FILES))
        rows.append(
            row | {"file_path": path, "row_no": row_no, "modified_at": _FILES[path]}
        )
    return rows


def _make_stale_row(rng, table, fresh_row):
    """Return a copy of the row with stale and missing values to simulate an earlier load."""
    timestamps = [utc(2023, 3, 26, 1, 30, 0, 1), utc(2024, 2, 29, 12), utc(2026, 6, 1)]
    row = fresh_row | {name: rng.choice(timestamps) for name in schema.AUDIT_COLUMNS}
    stale_values = {
        "string": ["web", "", hashlib.sha256(b"gone").hexdigest()],
        "date": [date(1000, 1, 1)],
    }
    for name, dtype in table.columns.items():
        if name not in (table.key, *table.required) and rng.random() < 0.1:
            row[name] = rng.choice([None, *stale_values.get(dtype, [])])
    return row


def _generate_legacy_rows(rng, raw_rows):
    numeric_values = [
        2016.0,
        0.0,
        -0.0,
        -1.0,
        2.5,
        1e15,
        1e15 - 1,
        float("nan"),
        float("inf"),
        None,
    ]
    numeric_columns = ["year", "hcp_dedup", "npi"]
    rows = [
        row
        | {name: rng.choice(numeric_values) for name in numeric_columns}
        | {"session_title": rng.choice(["Keynote", "", None])}
        for row in raw_rows
    ]
    columns = dict.fromkeys(
        ["session_title", *reversed(schema.RAW_CELLS[:-2])], pa.string()
    )
    columns |= dict.fromkeys(numeric_columns, pa.float64())
    return rows, columns | {"file_path": pa.string(), "row_no": pa.int64()}


def _generate_match_labels(rng, raw_rows):
    candidates = [
        *raw_rows[:30],
        {"file_path": None, "row_no": 1},
        {"file_path": "gone.xlsx", "row_no": 1},
    ]
    columns = {"pair_id": pa.int64(), "same_person": pa.bool_()}
    rows = [
        {"pair_id": n, "same_person": rng.choice([True, False, None])}
        for n in range(80)
    ]
    for side in ("left", "right"):
        columns |= {f"{side}_file_path": pa.string(), f"{side}_row_no": pa.int64()}
        for row in rows:
            candidate = rng.choice(candidates)
            row |= {
                f"{side}_{name}": candidate[name] for name in schema.POSITION_COLUMNS
            }
    return rows, columns
