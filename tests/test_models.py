"""Tests for model accuracy on held-out labels and model behaviour on edge cases."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, count, sort_array

from rosterloom import roster_entries
from rosterloom.models import (
    forecast,
    learning,
    queries,
    segments,
    suggestions,
    term_votes,
)
from rosterloom.models.text_labels import predict_specialties, predict_topics
from rosterloom.plans.delivery import read_memberships_and_events
from rosterloom.plans.tables import event_table, membership_table
from rosterloom.workspace import materialize_with_metrics
from tests.support.compare import records, run_sql, run_statement, tuples
from tests.support.rosters import JANE, frame, make_raw_df

YEAR = queries.FORECAST_YEAR

PAIRS_WITH_NAME_RULE = """
    SELECT pair_id, same_person,
           coalesce(lower(l.hcp_full_name) = lower(r.hcp_full_name), false) AS predicted_same
    FROM match_labels
    JOIN roster_rows AS l ON l.file_path = left_file_path AND l.row_no = left_row_no
    JOIN roster_rows AS r ON r.file_path = right_file_path AND r.row_no = right_row_no
"""


@pytest.fixture
def learnable(data_dir, medium_dir):
    """Return whether the dataset has a learnable signal; the edge-case dataset is random."""
    return data_dir == medium_dir


def test_match_model_halves_errors_of_exact_name_baseline(spark, data_dir, learnable):
    def get_pair_labels(rows):
        return sorted((row["pair_id"], row["same_person"]) for row in rows)

    def count_errors(rows):
        return sum(row["same_person"] == (not row["predicted_same"]) for row in rows)

    baseline = run_sql(data_dir, PAIRS_WITH_NAME_RULE).to_pylist()
    scored_pairs = records(queries.person_match_model(spark, data_dir))
    assert get_pair_labels(scored_pairs) == get_pair_labels(baseline)
    for row in scored_pairs:
        assert 0 <= row["match_score"] <= 1
        assert row["predicted_same"] == (row["match_score"] >= 0.5)
    if learnable:
        assert count_errors(scored_pairs) <= count_errors(baseline) / 2


def test_specialty_predictions_beat_majority_class_baseline(spark, data_dir, learnable):
    labels = defaultdict(set)
    for row in run_statement(data_dir, "specialization_table"):
        labels[row["source_id"]].add(row["specialization"])
    people = {
        row["source_id"]
        for row in run_statement(data_dir, "biography_table")
        if row["overview"]
    }
    result = tuples(queries.specialty_from_biography(spark, data_dir))
    assert [row[0] for row in result] == sorted(people)
    for person, has_label, predicted, is_correct in result:
        assert predicted in set().union(*labels.values())
        assert has_label == bool(labels[person])
        assert is_correct == (predicted in labels[person] if has_label else None)
    if learnable:
        correct_flags = [row[3] for row in result if row[1]]
        majority_count = max(
            Counter(label for person in people for label in labels[person]).values()
        )
        assert sum(correct_flags) >= majority_count + 0.1 * len(correct_flags)


def test_topic_predictions_beat_majority_class_baseline(spark, data_dir, learnable):
    result = tuples(queries.topic_from_event_name(spark, data_dir))
    assert [row[:3] for row in result] == sorted(
        (
            event["transaction_id"],
            event["cme_name"],
            (event["topic"] or "").strip() or None,
        )
        for event in run_statement(data_dir, "event_table")
        if event["cme_name"]
    )
    topic_counts = Counter(row[2] for row in result if row[2])
    assert all(row[3] in topic_counts for row in result)
    if learnable:
        assert (
            sum(row[2] == row[3] for row in result)
            >= max(topic_counts.values()) + 0.25 * topic_counts.total()
        )


def predict_label_map(spark, texts, labels):
    input_dfs = frame(spark, "id text", texts), frame(spark, "id label", labels)
    return dict(tuples(term_votes.predict_labels(*input_dfs)))


@pytest.mark.parametrize("label_count", [800, 2_100])
def test_predicts_every_label_at_high_cardinality(spark, label_count):
    labels = [f"subject {i % label_count}" for i in range(4 * label_count)]
    rows = [
        (f"{n}", f"update {n % 11} on {label}x", label)
        for n, label in enumerate(labels)
    ]
    events_df = frame(spark, "transaction_id cme_name topic", rows)
    assert all(row[2] == row[3] for row in tuples(predict_topics(events_df)))
    people_df = frame(spark, "source_id overview specialization", rows)
    assert all(
        row["is_correct"] for row in records(predict_specialties(people_df, people_df))
    )


def test_predicts_topics_distinguished_only_by_pairs_of_common_terms(spark):
    term_pairs = [
        (f"organ{n % 40}", f"therapy{n // 40 % 40}") for n in range(3 * 40 * 40)
    ]
    rows = [
        (f"{n}", f"{a} update on {b}", f"{a} {b}")
        for n, (a, b) in enumerate(term_pairs)
    ]
    events_df = frame(spark, "transaction_id cme_name topic", rows)
    assert all(row[2] == row[3] for row in tuples(predict_topics(events_df)))


def test_pruned_voting_matches_exhaustive_leave_one_out_scoring(spark):
    rng = random.Random(0)
    keys = range(300)
    scale = 720_720
    texts = {key: rng.sample("abcdefghijkl", rng.randint(1, 4)) for key in keys}
    label_names = [f"label {i}" for i in range(60)]
    labels = {key: rng.sample(label_names, rng.choice([1, 2, 12])) for key in keys}

    def predict_brute_force(key):
        train_keys = [other for other in keys if other != key]
        scores = Counter()

        def sum_label_weights(examples):
            example_weights = (
                {name: scale // len(labels[n]) for name in labels[n]} for n in examples
            )
            return sum(map(Counter, example_weights), Counter())

        total_weights = sum_label_weights(train_keys)
        for term in texts[key]:
            examples = [other for other in train_keys if term in texts[other]]
            for label, weight in sum_label_weights(examples).items():
                prior = total_weights[label] / scale / len(keys)
                excess = max(
                    (weight / scale - len(examples) * prior) / (len(examples) + 2), 0
                )
                scores[label] += math.ceil(excess * (excess + 0.03) * scale)
        return min(scores, key=lambda label: (-scores[label], label))

    inputs = (
        [(key, item) for key in keys for item in items[key]]
        for items in (texts, labels)
    )
    assert predict_label_map(spark, *inputs) == {
        key: predict_brute_force(key) for key in keys
    }


def test_own_label_does_not_leak_into_prediction(spark):
    labels = [(n, f"only {n}") for n in range(30)]
    predicted = predict_label_map(spark, [(n, f"word{n}") for n in range(30)], labels)
    assert all(predicted[n] not in (None, label) for n, label in labels)


@pytest.mark.parametrize("second", [1, 2])
def test_two_labelled_rows_are_predicted_from_each_other(spark, second):
    predicted = predict_label_map(
        spark, [(0, "x"), (second, "y"), (9, "")], [(0, "a"), (second, "b")]
    )
    assert (predicted[0], predicted[second]) == ("b", "a")
    assert predicted[9] in ("a", "b")


@pytest.mark.parametrize("second", range(1, 7))
def test_two_labelled_rows_never_share_a_fold(spark, second):
    df = frame(spark, "id features label", [(0, [1.0], True), (second, [2.0], False)])
    predictions_df = learning.cross_fit(df, "id", learning.learn_chance, folds=2)
    assert tuples(predictions_df.select("id", "prediction")) == [
        (0, 1 / 3),
        (second, 2 / 3),
    ]


def test_single_training_label_is_predicted_only_for_unlabelled_rows(spark):
    predicted = predict_label_map(
        spark, [(n, f"word{n}") for n in range(20)], [(0, "a")]
    )
    assert predicted == {n: "a" if n else None for n in range(20)}


def test_predicts_probabilities_in_session_with_observed_metrics(spark):
    examples_df = spark.range(40).selectExpr(
        "array(double(id)) AS features", "id >= 20 AS label"
    )
    df, _ = materialize_with_metrics(examples_df, rows=count("*"))
    probabilities = [
        probability for *_, probability in tuples(learning.learn_chance(df, df))
    ]
    assert (
        probabilities == sorted(probabilities)
        and probabilities[19] < 0.5 < probabilities[20]
    )


def test_term_extraction_does_not_truncate_long_text(spark):
    texts_df = frame(spark, "text", [("and " * 10_000 + "lungs",), ("and and lungs",)])
    assert (
        texts_df.select(sort_array(term_votes.extract_terms("text"))).distinct().count()
        == 1
    )


@pytest.mark.usefixtures("hostile_session")
def test_placeholder_with_many_texts_and_labels_does_not_dominate_predictions(spark):
    texts = [("tba", f"treats lungs and case{n}") for n in range(600)]
    texts += [(name, "treats lungs") for name in "abc"] + [
        (name, "treats skin") for name in "wxyz"
    ]
    labels = [("tba", f"field {n}") for n in range(300)]
    labels += [(name, "lung") for name in "ab"] + [(name, "skin") for name in "wxy"]
    predicted = predict_label_map(spark, texts, labels)
    assert (predicted["c"], predicted["z"], predicted["tba"]) == (
        "lung",
        "skin",
        "lung",
    )


def test_sixth_sponsor_in_history_affects_suggestions(spark):
    histories = {
        "Five": "abcde",
        "Six": "abcdef",
        "Fellow": "fz",
        "P": "y",
        "Q": "y",
        "R": "y",
    }
    rows = [
        JANE | {"hcp_full_name": name, "sponsor": sponsor}
        for name, sponsors in histories.items()
        for sponsor in sponsors
    ]
    entries_df = roster_entries(make_raw_df(spark, rows))
    suggestions_df = suggestions.suggest_sponsors(
        membership_table(entries_df), event_table(entries_df), YEAR
    )
    names_df = entries_df.filter("hcp_full_name IN ('Five', 'Six')").select(
        "source_id", "hcp_full_name"
    )
    ranked_df = suggestions_df.join(names_df.distinct(), "source_id")[
        "hcp_full_name", "position", "sponsor"
    ]
    assert [row[2] for row in tuples(ranked_df)] == ["f", "y", "z", "z", "y"]


def test_suggestions_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir, learnable
):
    event_facts = {
        event["member_of"]: event for event in run_statement(data_dir, "event_facts")
    }
    past_sponsors = defaultdict(set)
    future_sponsors = defaultdict(set)
    for membership in run_statement(data_dir, "membership_table"):
        event = event_facts[membership["member_of"]]
        if event["sponsor"] and event["event_year"]:
            split = past_sponsors if event["event_year"] < YEAR else future_sponsors
            split[membership["source_id"]].add(event["sponsor"])
    popularity = Counter(
        sponsor for sponsors in past_sponsors.values() for sponsor in sponsors
    )
    ranked_sponsors = sorted(
        popularity, key=lambda sponsor: (-popularity[sponsor], sponsor)
    )

    suggested = defaultdict(list)
    result = tuples(queries.sponsor_suggestions(spark, data_dir))
    for person, rank, sponsor, is_hit in result:
        suggested[person].append(sponsor)
        assert rank == len(suggested[person])
        assert is_hit == (sponsor in future_sponsors[person])
    assert set(suggested) <= set(past_sponsors)
    hits = baseline_hits = 0
    for person, seen_sponsors in past_sponsors.items():
        eligible = [
            sponsor for sponsor in ranked_sponsors if sponsor not in seen_sponsors
        ]
        assert len(suggested[person]) == len(set(suggested[person]) & set(eligible))
        assert len(suggested[person]) == min(5, len(eligible))
        hits += len(future_sponsors[person] & set(suggested[person]))
        baseline_hits += len(future_sponsors[person] & set(eligible[:5]))
    if learnable:
        assert hits > baseline_hits


def test_return_scores_rank_returning_faculty_higher(spark, data_dir, learnable):
    year_by_event = {
        event["member_of"]: event["event_year"]
        for event in run_statement(data_dir, "event_facts")
    }
    events_by_person = defaultdict(set)
    for membership in run_statement(data_dir, "membership_table"):
        events_by_person[membership["source_id"]].add(membership["member_of"])
    expected = []
    for person in sorted(events_by_person):
        years = list(filter(None, map(year_by_event.get, events_by_person[person])))
        if past_years := [year for year in years if year < YEAR]:
            expected.append((person, len(past_years), max(past_years), YEAR in years))
    result = tuples(queries.faculty_return_forecast(spark, data_dir))
    assert [row[:4] for row in result] == expected
    assert all(0 <= row[4] <= 1 for row in result)
    if learnable:
        positive_scores = np.array([row[4] for row in result if row[3]])
        negative_scores = np.array([row[4] for row in result if not row[3]])
        assert (
            np.sign(positive_scores[:, None] - negative_scores).mean() + 1
        ) / 2 >= 0.7


def test_future_data_does_not_leak_into_forecasts(spark, medium_dir):
    memberships_df, events_df = read_memberships_and_events(spark, medium_dir)
    input_dfs = (memberships_df, memberships_df.filter(col("year") < f"{YEAR}"))
    scores, past_only_scores = (
        dict(
            tuples(
                forecast.forecast_faculty_return(df, YEAR).select(
                    "source_id", "return_score"
                )
            )
        )
        for df in input_dfs
    )
    assert scores == pytest.approx(past_only_scores)
    ranking, past_only_ranking = (
        tuples(suggestions.suggest_sponsors(df, events_df, YEAR).drop("came_true"))
        for df in input_dfs
    )
    assert ranking == past_only_ranking


def test_segments_are_ordered_compact_and_cover_all_faculty(spark, data_dir, learnable):
    event_facts = {
        event["member_of"]: event for event in run_statement(data_dir, "event_facts")
    }
    feature_sets = defaultdict(lambda: [set(), set(), set(), set()])
    for membership in run_statement(data_dir, "membership_table"):
        key, event = membership["member_of"], event_facts[membership["member_of"]]
        chaired_event = key if "chair" in membership["designation"] else None
        feature_values = (key, event["sponsor"], event["topic"], chaired_event)
        for values, value in zip(feature_sets[membership["source_id"]], feature_values):
            values.update({value} - {None})
    result = tuples(queries.faculty_segments(spark, data_dir))
    assert [row[:5] for row in result] == [
        (key, *map(len, feature_sets[key])) for key in sorted(feature_sets)
    ]
    assert len({row[1:] for row in result}) == len({row[1:5] for row in result})
    if learnable:
        counts = np.array([row[1:5] for row in result])
        segment_ids = np.array([row[5] for row in result])
        segment_masks = [segment_ids == segment_id for segment_id in range(1, 6)]
        assert np.all(np.diff([counts[mask, 0].mean() for mask in segment_masks]) >= 0)
        points = np.log1p(counts)
        centroids = np.array([points[mask].mean(axis=0) for mask in segment_masks])
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        squared_errors = squared_distances[np.arange(len(points)), segment_ids - 1]
        assert np.mean(squared_errors <= squared_distances.min(axis=1)) >= 0.95
        assert squared_errors.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("point_count", [1, 4, 6])
def test_few_distinct_points_populate_as_many_segments_as_possible(spark, point_count):
    rows = [
        JANE | {"hcp_full_name": f"{first_name} {event_count}", "cme_name": f"Talk {i}"}
        for event_count in range(1, point_count + 1)
        for first_name in ("Ann", "Bo")
        for i in range(event_count)
    ]
    entries_df = roster_entries(make_raw_df(spark, rows))
    segments_df = segments.segment_faculty(
        membership_table(entries_df), event_table(entries_df)
    )
    segment_ids = [
        segment_id
        for _, segment_id in tuples(
            segments_df.select("event_count", "segment").distinct()
        )
    ]
    assert len(segment_ids) == point_count and segment_ids == sorted(segment_ids)
    assert set(segment_ids) == set(range(1, min(point_count, 5) + 1))
