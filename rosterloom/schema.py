"""Schemas of the roster sheets and the nine tables they are loaded into."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

# Maps each loaded sheet header to its column name in the staged table.
# The "affliation" typo matches the source sheets.
STAGED_NAMES = {
    "HCP Full Name": "hcp_full_name",
    "HCP Dedup": "dedup_id",
    "Credential": "credential",
    "Specialty": "specialization",
    "Institution": "affiliation",
    "City": "city",
    "State": "state",
    "Country": "country",
    "Role": "designation",
    "Topic": "topic",
    "CME name": "cme_name",
    "Year": "year",
    "Sponsor": "sponsor",
    "Disclosures": "cme_disclosure",
    "Source Link": "cme_url",
    "email": "contact",
    "Bio": "overview",
    "NPI": "npi",
    "Source for HCP affliation or bio": "source_url",
}

# Sheet headers used for the curators' own bookkeeping. These are never loaded.
CURATION_HEADERS = (
    "Notes",
    "Prof or Assoc Prof etc",
    "Completed by",
    "Source Link for HCP Affiliation and Bio",
)

# Maps every sheet header to its column name in the raw table.
CELL_NAMES = {
    header: header.lower().replace(" ", "_")
    for header in (*STAGED_NAMES, *CURATION_HEADERS)
}

RAW_CELLS = tuple(CELL_NAMES.values())
STAGED_CELLS = tuple(STAGED_NAMES.values())
NAME_PARTS = ("hcp_first_name", "hcp_middle_name", "hcp_last_name")
LOCATION_COLUMNS = ("city", "state", "country")

# A row's position in the source files. Sorting by these columns defines which row comes first.
POSITION_COLUMNS = ("file_path", "row_no")

AUDIT_COLUMNS = {"created_at": "timestamp", "updated_at": "timestamp"}


def text_columns(*names: str) -> dict[str, str]:
    """Map each column name to the ``string`` type."""
    return dict.fromkeys(names, "string")


def ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


RAW_SCHEMA = ddl(
    {"file_path": "string", "row_no": "bigint", "modified_at": "timestamp"}
    | text_columns(*RAW_CELLS)
)


@dataclass(frozen=True, eq=False)
class Table:
    """The schema and constraints of a stored table.

    Attributes:
        name: The table's name in the store.
        columns: Column names mapped to their Spark types. The first column is the primary key.
        required: Non-nullable columns other than the primary key.
        max_lengths: String columns mapped to their maximum length in characters.
        parents: Foreign key columns mapped to the tables they reference.
        insert_only: Whether a load leaves existing rows unchanged instead of upserting.
    """

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: Mapping[str, Table] = field(default_factory=dict)
    insert_only: bool = False

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def values(self) -> list[str]:
        """The column names, excluding the primary key and audit timestamps."""
        return [
            name
            for name in self.columns
            if name != self.key and name not in AUDIT_COLUMNS
        ]

    @property
    def schema(self) -> str:
        return ddl(self.columns)

    def with_columns(self, **columns: str) -> Table:
        """Return a copy with extra columns, which a store adds on the first batch that has them."""
        return replace(self, columns={**self.columns, **columns})

    def without_length_limits(self) -> Table:
        """Return a copy without length limits, keeping the key and ``NOT NULL`` constraints."""
        return replace(self, max_lengths={})

    def __repr__(self) -> str:
        return f"Table({self.name})"


EVENTS = Table(
    "continuing_medical_education",
    text_columns("transaction_id", "therapeutic_area", "sponsor", "cme_name", "topic")
    | {"year": "date", "cme_url": "string"}
    | AUDIT_COLUMNS,
    required=tuple(AUDIT_COLUMNS),
    max_lengths={"transaction_id": 255, "therapeutic_area": 255, "sponsor": 255},
    insert_only=True,
)
PROFILES = Table(
    "hcp_profile",
    text_columns("transaction_id", "source", "source_id", *NAME_PARTS, "source_url")
    | AUDIT_COLUMNS,
)
PROFILES_WITH_NPI = PROFILES.with_columns(npi="string")
INSTITUTIONS = Table(
    "affiliation_master",
    text_columns("affiliation_id", "reference", "affiliation", *LOCATION_COLUMNS)
    | AUDIT_COLUMNS,
)

PROFILE_ID = "hcp_profile_transaction_id"

# Columns that hold content keys across the nine tables.
ID_COLUMNS = ("transaction_id", "source_id", "member_of", "affiliation_id", PROFILE_ID)


def _define_child_table(name: str, *columns: str, **other_parents: Table) -> Table:
    return Table(
        name,
        text_columns("transaction_id", "source", "source_id", *columns) | AUDIT_COLUMNS,
        parents={PROFILE_ID: PROFILES, **other_parents},
    )


MEMBERSHIPS = _define_child_table(
    "hcp_membership_and_committee",
    "designation",
    "year",
    "therapeutic_area",
    "member_of",
    PROFILE_ID,
    member_of=EVENTS,
)
AFFILIATIONS = _define_child_table(
    "hcp_affiliation",
    "reference",
    "affiliation_id",
    PROFILE_ID,
    affiliation_id=INSTITUTIONS,
)
SPECIALIZATIONS = _define_child_table(
    "hcp_specialization", "specialization", PROFILE_ID
)
CONTACTS = _define_child_table("hcp_contact", "contact", PROFILE_ID, "contact_type")
CREDENTIALS = _define_child_table("hcp_credential", "credential", PROFILE_ID)
BIOGRAPHIES = _define_child_table(
    "hcp_add_features", "cme_disclosure", "overview", PROFILE_ID
)

PARENT_TABLES = (EVENTS, PROFILES, INSTITUTIONS)
CHILD_TABLES = (
    MEMBERSHIPS,
    AFFILIATIONS,
    SPECIALIZATIONS,
    CONTACTS,
    CREDENTIALS,
    BIOGRAPHIES,
)
TABLES = PARENT_TABLES + CHILD_TABLES
