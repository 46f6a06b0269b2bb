"""Small hand-written test rosters. All names, addresses and numbers are fictional."""

from datetime import datetime, timezone

import pyarrow as pa

from rosterloom.schema import RAW_CELLS

RAW_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
    | dict.fromkeys(RAW_CELLS, pa.string())
)

JANE = {
    "hcp_full_name": "Jane Doe",
    "credential": "MD",
    "specialty": "Oncology",
    "institution": "Lakeside Clinic",
    "city": "Boston",
    "state": "MA",
    "country": "USA",
    "role": "Speaker",
    "topic": "Lung Cancer",
    "cme_name": "Onc Update",
    "year": "2021",
    "sponsor": "Acme",
    "source_link": "https://example.org/e1",
}

_PARIS_INSTITUTION = {
    "institution": "Rive Institute",
    "city": "paris",
    "country": "france",
}

# Eleven rows that together exercise every cleaning rule once.
GOLDEN_ROWS = [
    JANE,
    JANE | {"notes": "checked"},
    JANE
    | {
        "hcp_full_name": "JANE DOE",
        "credential": " md ",
        "institution": "LAKESIDE CLINIC",
        "city": " Boston ",
        "source_link": "https://example.org/e2",
        "email": " Jane@Example.org ",
        "source_for_hcp_affliation_or_bio": "https://example.org/jane",
    },
    JANE
    | {
        "hcp_dedup": "B",
        "specialty": "Oncology, and Hand Surgery,, and oncology",
        "role": None,
        "institution": None,
    },
    JANE
    | _PARIS_INSTITUTION
    | {
        "hcp_full_name": "John Q. O'Neil-Smith",
        "cme_name": "heme forum",
        "role": "Chair",
        "state": "idf",
        "credential": "MD, PhD",
        "bio": " Leads Trials ",
        "disclosures": "Advisor",
    },
    JANE
    | _PARIS_INSTITUTION
    | {
        "hcp_full_name": "José de la Cruz",
        "cme_name": "heme forum",
        "year": None,
        "state": None,
        "email": " ",
        "credential": " ",
        "disclosures": "Grant",
    },
    JANE
    | {
        "hcp_full_name": "Ravi",
        "specialty": "Head and Neck",
        "bio": "Surgeon",
        "year": "2021.0",
    },
    JANE | {"hcp_full_name": "Jane Doe "},
    {},
    JANE | {"hcp_full_name": None},
    JANE | {"sponsor": None},
]

GOLDEN_ROW_COUNTS = {
    "continuing_medical_education": 4,
    "hcp_profile": 6,
    "affiliation_master": 3,
    "hcp_membership_and_committee": 6,
    "hcp_affiliation": 6,
    "hcp_specialization": 7,
    "hcp_contact": 2,
    "hcp_credential": 6,
    "hcp_add_features": 2,
}


def utc(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def make_raw_table(rows, file_path="raw/a.xlsx", modified_at=utc(2025, 1, 15)):
    """Build an Arrow table of raw rows. ``row_no`` defaults to each row's 1-based position."""
    rows_with_metadata = [
        {"file_path": file_path, "row_no": row_no, "modified_at": modified_at} | row
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_metadata, RAW_ARROW_SCHEMA)


def make_raw_df(spark, rows, **file_metadata):
    return spark.createDataFrame(make_raw_table(rows, **file_metadata))


def frame(spark, columns, rows):
    """Create a DataFrame from tuples and space-separated column names, inferring the types."""
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=columns.split())
    )
