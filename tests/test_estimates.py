"""Check sketch-based estimates against exact counts."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from rosterloom import roster_entries
from rosterloom.estimates import queries, sketches
from rosterloom.plans.delivery import read_memberships_and_events
from tests.support.compare import records, run_sql, run_statement, tuples


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def group_faculty_by_sponsor_and_year(data_dir):
    events_by_id = {
        event["member_of"]: event for event in run_statement(data_dir, "event_facts")
    }
    faculty = defaultdict(lambda: defaultdict(list))
    for membership in run_statement(data_dir, "membership_table"):
        event = events_by_id[membership["member_of"]]
        if event["sponsor"] and event["event_year"]:
            faculty[event["sponsor"]][event["event_year"]].append(
                membership["source_id"]
            )
    return faculty


def count_distinct_people_between(faculty_by_year, first_year, last_year):
    return len(
        {
            person
            for year in faculty_by_year
            if first_year <= year <= last_year
            for person in faculty_by_year[year]
        }
    )


def test_estimates_key_cardinality_per_folder_and_overall(spark, data_dir):
    rows_by_folder = {None: []}
    for row in run_statement(data_dir, "content_key"):
        for folder in (None, row["file_path"].rpartition("/")[0]):
            rows_by_folder.setdefault(folder, []).append(row)
    keys = ("source_id", "member_of", "affiliation_id")
    assert {
        row[0]: row[1:] for row in tuples(queries.approx_key_audit(spark, data_dir))
    } == {
        folder: (
            len(rows),
            *(about(len({row[key] for row in rows} - {None})) for key in keys),
        )
        for folder, rows in rows_by_folder.items()
    }


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    raw_df = spark.range(150_000).select(
        concat(col("id") % 2, lit("/a.xlsx")).alias("file_path"),
        concat(lit("Person "), col("id") % 100_001).alias("hcp_full_name"),
    )
    estimates_df = sketches.estimate_folder_cardinalities(
        roster_entries(raw_df)
    ).select("folder", "people")
    assert tuples(estimates_df) == [
        (None, about(100_001)),
        ("0", about(75_000)),
        ("1", about(75_000)),
    ]


def test_estimates_yearly_and_cumulative_sponsor_reach(spark, data_dir):
    assert {
        row[:2]: row[2:]
        for row in tuples(queries.approx_sponsor_reach(spark, data_dir))
    } == {
        (sponsor, year): (
            len(source_ids),
            about(len(set(source_ids))),
            about(count_distinct_people_between(faculty_by_year, 0, year)),
        )
        for sponsor, faculty_by_year in group_faculty_by_sponsor_and_year(
            data_dir
        ).items()
        for year, source_ids in faculty_by_year.items()
    }


def test_stored_sketches_estimate_reach_for_year_range(spark, medium_dir, tmp_path):
    path = str(tmp_path / "summaries")
    sketches.build_sponsor_reach_sketches(
        *read_memberships_and_events(spark, medium_dir)
    ).write.parquet(path)
    assert dict(
        tuples(sketches.estimate_reach_between(spark.read.parquet(path), 2019, 2022))
    ) == {
        sponsor: about(exact_count)
        for sponsor, faculty_by_year in group_faculty_by_sponsor_and_year(
            medium_dir
        ).items()
        if (exact_count := count_distinct_people_between(faculty_by_year, 2019, 2022))
    }


def test_faculty_size_quantiles_are_within_rank_error(spark, data_dir):
    memberships = {
        (row["member_of"], row["source_id"])
        for row in run_statement(data_dir, "membership_table")
    }
    faculty_counts = Counter(event_id for event_id, _ in memberships)
    sizes_by_topic = defaultdict(list)
    for event in run_statement(data_dir, "event_facts"):
        sizes_by_topic[event["topic"]].append(faculty_counts[event["member_of"]])
    result = records(queries.approx_faculty_size_quantiles(spark, data_dir))
    assert len(result) == len(sizes_by_topic)
    for row in result:
        sizes = sorted(sizes_by_topic[row["topic"]])
        assert (row["event_count"], row["max_size"]) == (len(sizes), sizes[-1])
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(math.floor((quantile - 0.005) * len(sizes)), 1)
            assert (
                row[column]
                in sizes[min_rank - 1 : math.ceil((quantile + 0.005) * len(sizes))]
            )


def test_frequent_values_include_common_and_exclude_rare_values(spark, data_dir):
    result = records(queries.frequent_values(spark, data_dir))
    raw_table = run_sql(
        data_dir,
        "SELECT hcp_full_name, institution, sponsor, cme_name FROM roster_rows",
    )
    for column, cells in raw_table.to_pydict().items():
        counts = Counter(filter(None, ((cell or "").lower().strip() for cell in cells)))
        non_empty_count = counts.total()
        reported = {
            row["cell_value"]: row for row in result if row["column_name"] == column
        }
        assert {
            value for value in counts if counts[value] >= 0.005 * non_empty_count
        } <= set(reported)
        for value, row in reported.items():
            assert counts[value] >= 0.004 * non_empty_count
            assert abs(row["estimated_rows"] - counts[value]) <= 0.001 * non_empty_count
            assert row["filled_rows"] == non_empty_count


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    position = col("id") % 10_000
    value = (
        when(position < 50, "common").when(position < 89, "rare").otherwise(F.hex("id"))
    )
    result_df = sketches.find_frequent_values(
        spark.range(400_000).select(value.alias("name")), ["name"]
    )
    assert tuples(result_df) == [
        ("name", "common", pytest.approx(2_000, abs=400), 400_000)
    ]
