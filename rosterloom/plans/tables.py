"""Build the nine tables from roster entries, each with one shuffle and no joins.

Foreign keys are hashes of values in the child row, so they are computed rather than looked up.
As a result, child rows are never orphaned and large events cause no data skew.

Every builder accepts ``within``: additional grouping columns that distinguish one load from
another. The table is then built per group, still in a single pass.
If ``load`` names a column that numbers the loads in run order, the builder instead returns
the final row for each key after all loads. See ``merge_loads``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    struct,
    transform,
    when,
)

from rosterloom import schema
from rosterloom.functions import keys
from rosterloom.functions.text import (
    normalize_text,
    null_if_empty,
    split_list,
    strip_conjunction,
    strip_to_null,
)
from rosterloom.functions.validity import valid_npi
from rosterloom.operators.digests import get_id_columns, pack, unpack
from rosterloom.operators.rows import first_row_per_key, first_non_null
from rosterloom.plans.folding import LOAD_COLUMNS, merge_loads
from rosterloom.schema import (
    NAME_PARTS,
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    PROFILE_ID,
    Table,
)

EVENT_CELLS = ("cme_name", "cme_url", "sponsor", "topic", "year")

_CHILD_KEY_BUILDERS: dict[Table, Callable[[], Column]] = {
    schema.MEMBERSHIPS: keys.membership_key,
    schema.AFFILIATIONS: keys.affiliation_key,
    schema.SPECIALIZATIONS: keys.specialization_key,
    schema.CONTACTS: keys.contact_key,
    schema.CREDENTIALS: keys.credential_key,
    schema.BIOGRAPHIES: keys.biography_key,
}


def has_event_data() -> Column:
    """Return a predicate that is true when any event column is non-null."""
    return coalesce(*EVENT_CELLS).isNotNull()


def with_child_keys(df: DataFrame, table: Table) -> DataFrame:
    """Add the profile foreign key and the primary key to the cleaned rows of a child table."""
    return df.withColumns(
        {PROFILE_ID: keys.profile_key(), table.key: _CHILD_KEY_BUILDERS[table]()}
    )


def event_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per event, using the values from its first entry."""
    if load:
        events = event_table(entries, [*within, load])
        return merge_loads(schema.EVENTS, events, ["transaction_id", *within], load)
    return build_events_with_position(entries, within).drop(*POSITION_COLUMNS)


def build_events_with_position(
    entries: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Build the event table, including the position of each event's first entry."""
    event_rows = entries.filter(has_event_data()).select(
        *within,
        *POSITION_COLUMNS,
        "cme_name",
        "cme_url",
        lower("sponsor").alias("sponsor"),
        lower("topic").alias("topic"),
        "year",
        "therapeutic_area",
        keys.event_key().alias("transaction_id"),
    )
    return first_row_per_key(
        event_rows, ["transaction_id", *within], POSITION_COLUMNS, keep_order=True
    )


def profile_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person, with their first entry's name and first non-null source URL."""
    return _build_profiles(entries, ["source_url"], within, load)


def build_profiles_with_npi(entries: DataFrame) -> DataFrame:
    """Build the profile table with each person's first valid NPI, if any, as ``npi``."""
    return _build_profiles(
        entries.withColumn("npi", valid_npi("npi")), ["source_url", "npi"]
    )


def institution_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per institution name and location, using the spelling from its first entry."""
    institution_rows = entries.dropna(subset="affiliation").select(
        *_grouping_columns(within, load),
        *POSITION_COLUMNS,
        col("source").alias("reference"),
        "affiliation",
        *map(_normalize_column, LOCATION_COLUMNS),
        keys.institution_key().alias("affiliation_id"),
    )
    key_columns = ["affiliation_id", *within]
    if load:
        return merge_loads(
            schema.INSTITUTIONS, institution_rows, key_columns, load, POSITION_COLUMNS
        )
    return first_row_per_key(institution_rows, key_columns, POSITION_COLUMNS)


def select_role_entries(entries: DataFrame) -> DataFrame:
    """Filter to entries with a role and an event, lowercase the role and add ``member_of``."""
    return entries.filter(
        col("designation").isNotNull() & has_event_data()
    ).withColumns({"designation": lower("designation"), "member_of": keys.event_key()})


def membership_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person, event and role."""
    value_columns = ["designation", "year", "therapeutic_area", "member_of"]
    return _build_child_table(
        schema.MEMBERSHIPS, select_role_entries(entries), value_columns, within, load
    )


def affiliation_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person and institution, with a null institution for entries without one."""
    value_columns = [
        when(col("affiliation").isNotNull(), col("source")).alias("reference"),
        keys.institution_key().alias("affiliation_id"),
    ]
    return _build_collision_free_child_table(
        schema.AFFILIATIONS, entries, value_columns, within, load
    )


def specialization_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person and specialty by exploding the comma-separated lists."""
    specialties = (
        entries.withColumn("item", explode(split_list("specialization")))
        .withColumn("specialization", strip_conjunction("item"))
        .filter(col("specialization") != "")
    )
    value_columns = ["specialization"]
    return _build_collision_free_child_table(
        schema.SPECIALIZATIONS, specialties, value_columns, within, load
    )


def contact_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person and email address. Addresses are trimmed but otherwise unchanged."""
    value_columns = [
        strip_to_null("contact").alias("contact"),
        lit("email").alias("contact_type"),
    ]
    return _build_child_table(
        schema.CONTACTS, entries.dropna(subset="contact"), value_columns, within, load
    )


def credential_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person and credential string. Values such as "MD, PhD" are not split."""
    credential_rows = entries.dropna(subset="credential")
    return _build_child_table(
        schema.CREDENTIALS,
        credential_rows,
        [_normalize_column("credential")],
        within,
        load,
    )


def biography_table(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> DataFrame:
    """Build one row per person, biography and accompanying disclosure."""
    value_columns = [_normalize_column("cme_disclosure"), _normalize_column("overview")]
    return _build_child_table(
        schema.BIOGRAPHIES,
        entries.dropna(subset="overview"),
        value_columns,
        within,
        load,
    )


BUILDERS: dict[Table, Callable[..., DataFrame]] = {
    schema.EVENTS: event_table,
    schema.PROFILES: profile_table,
    schema.INSTITUTIONS: institution_table,
    schema.MEMBERSHIPS: membership_table,
    schema.AFFILIATIONS: affiliation_table,
    schema.SPECIALIZATIONS: specialization_table,
    schema.CONTACTS: contact_table,
    schema.CREDENTIALS: credential_table,
    schema.BIOGRAPHIES: biography_table,
}


def build_tables(
    entries: DataFrame, within: Sequence[str] = (), load: str | None = None
) -> dict[Table, DataFrame]:
    """Build all nine tables, parents first. The DataFrames are evaluated lazily."""
    return {
        table: builder(entries, within, load) for table, builder in BUILDERS.items()
    }


def with_row_keys(
    entries: DataFrame,
    name: str,
    clean_item: Callable[[Column], Column] = strip_conjunction,
) -> DataFrame:
    """Add an array of ``table_name`` and ``row_key`` structs for each entry's keys in all tables.

    The array has one element per table except specializations, then one per listed specialty.
    The key is null if the entry produces no row for that table.
    """
    cleaned = entries.withColumns(
        {
            "entry": struct("*"),
            "member_of": when(has_event_data(), keys.event_key()),
            "affiliation_id": keys.institution_key(),
            "designation": lower("designation"),
            "contact": strip_to_null("contact"),
            "contact_type": lit("email"),
        }
        | {
            column: _normalize_column(column)
            for column in ("credential", "overview", "cme_disclosure")
        }
    )

    def build_child_key(table: Table, required_column: str) -> Column:
        return when(
            col("entry")[required_column].isNotNull(), _CHILD_KEY_BUILDERS[table]()
        )

    def build_key_struct(table: Table, key: Column) -> Column:
        return struct(lit(table.name).alias("table_name"), key.alias("row_key"))

    def build_specialty_struct(item: Column) -> Column:
        return build_key_struct(
            schema.SPECIALIZATIONS, when(item != "", keys.specialization_key(item))
        )

    scalar_keys = {
        schema.EVENTS: col("member_of"),
        schema.PROFILES: keys.profile_key(),
        schema.INSTITUTIONS: col("affiliation_id"),
        schema.MEMBERSHIPS: when(
            has_event_data(), build_child_key(schema.MEMBERSHIPS, "designation")
        ),
        schema.AFFILIATIONS: keys.affiliation_key(),
        schema.CONTACTS: build_child_key(schema.CONTACTS, "contact"),
        schema.CREDENTIALS: build_child_key(schema.CREDENTIALS, "credential"),
        schema.BIOGRAPHIES: build_child_key(schema.BIOGRAPHIES, "overview"),
    }
    specialties = transform(split_list(coalesce("specialization", lit(""))), clean_item)
    key_structs = array(
        *(build_key_struct(table, key) for table, key in scalar_keys.items())
    )
    return cleaned.select(
        "entry.*",
        concat(key_structs, transform(specialties, build_specialty_struct)).alias(name),
    )


def _normalize_column(name: str) -> Column:
    return null_if_empty(normalize_text(name)).alias(name)


def _grouping_columns(within: Sequence[str], load: str | None) -> list[str]:
    return [*within, load] if load else [*within]


def _build_profiles(
    entries: DataFrame,
    first_non_null_columns: Sequence[str],
    within: Sequence[str] = (),
    load: str | None = None,
) -> DataFrame:
    if load:
        # Loads whose source names differ only in case share the same profiles.
        normalized_source = keys.key_text(lower("source")).alias("_source")
        value_columns = [*NAME_PARTS, "source", "source_id", *first_non_null_columns]
        profile_rows = entries.select(
            *within, load, *POSITION_COLUMNS, *value_columns, normalized_source
        )
        key_columns = ["source_id", "_source", *within]
        profiles = merge_loads(
            schema.PROFILES,
            profile_rows,
            key_columns,
            load,
            POSITION_COLUMNS,
            first_non_null_columns,
        )
        profiles = profiles.withColumn("first", struct(*NAME_PARTS))
    else:
        profiles = entries.groupBy("source_id", "source", *within).agg(
            F.min(struct(*POSITION_COLUMNS, *NAME_PARTS)).alias("first"),
            *(
                first_non_null(name, POSITION_COLUMNS).alias(name)
                for name in first_non_null_columns
            ),
        )
    return profiles.select(
        *within,
        "source_id",
        "source",
        *(null_if_empty(f"first.{part}").alias(part) for part in NAME_PARTS),
        *first_non_null_columns,
        keys.profile_key().alias("transaction_id"),
        *(LOAD_COLUMNS if load else ()),
    )


def _build_child_table(
    table: Table,
    entries: DataFrame,
    value_columns: Sequence[Column | str],
    within: Sequence[str],
    load: str | None,
) -> DataFrame:
    """Build a child table, keeping the first entry on a key collision (e.g. null and "none")."""
    child_rows = entries.select(
        *_grouping_columns(within, load),
        *POSITION_COLUMNS,
        "source",
        "source_id",
        *value_columns,
    )
    if load:
        return _merge_child_table_loads(
            table, child_rows, within, load, POSITION_COLUMNS
        )
    keyed = child_rows.withColumn(table.key, _CHILD_KEY_BUILDERS[table]())
    # Partitioning by the unpacked string key lets later checks and joins avoid another shuffle.
    id_columns = get_id_columns(keyed if within else child_rows)
    return (
        unpack(
            first_row_per_key(
                pack(keyed, id_columns), [table.key, *within], POSITION_COLUMNS
            ),
            id_columns,
        )
        .withColumn(PROFILE_ID, keys.profile_key())
        .select(*within, *table.values, table.key)
    )


def _build_collision_free_child_table(
    table: Table,
    entries: DataFrame,
    value_columns: Sequence[Column | str],
    within: Sequence[str],
    load: str | None,
) -> DataFrame:
    """Build a child table in which distinct values never share a key.

    Row order does not matter, so rows can be deduplicated before their keys are hashed.
    """
    child_rows = entries.select(
        *_grouping_columns(within, load), "source", "source_id", *value_columns
    )
    if load:
        return _merge_child_table_loads(table, child_rows, within, load)
    return with_child_keys(child_rows.distinct(), table).select(
        *within, *table.values, table.key
    )


def _merge_child_table_loads(
    table: Table,
    child_rows: DataFrame,
    within: Sequence[str],
    load: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    keyed = child_rows.withColumn(table.key, _CHILD_KEY_BUILDERS[table]())
    return (
        merge_loads(table, keyed, [table.key, *within], load, order_by)
        .withColumn(PROFILE_ID, keys.profile_key())
        .select(*within, *table.values, table.key, *LOAD_COLUMNS)
    )
