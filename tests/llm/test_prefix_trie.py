"""Tests for the prefix trie against reference SQL. All conversations are synthetic."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from rosterloom.llm.prefix_trie import TrieSizes, build_prefix_trie, with_end_digests
from rosterloom.llm.queries import shared_prefixes
from rosterloom.llm.ternary_tree import TernaryTree
from rosterloom.statements import load_statement
from tests.support.compare import assert_matches_sql, tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_median_insertion_balances_sibling_nodes():
    level, height = [TernaryTree([[turn] for turn in range(1_023)]).root.equal], 0
    while level:
        level, height = [
            child for node in level for child in (node.lower, node.higher) if child
        ], height + 1
    assert height == 10


@pytest.mark.parametrize(
    "sizes", [TrieSizes(1), TrieSizes(25, path_turns=2), TrieSizes()]
)
def test_trie_matches_sql_across_shard_and_path_sizes(spark, tmp_path, sizes):
    rng = random.Random(sizes.shard_turns)
    messages = [
        ("user", "hi"),
        ("user", "é😀?"),
        ("assistant", "hi"),
        ("use", "rhi"),
        ("", ""),
    ]
    weights = [6, 3, 1, 1, 1]
    paths = {
        n: rng.choices(messages, weights, k=rng.randint(0, 7)) for n in range(-20, 300)
    }
    paths |= dict.fromkeys(range(7, 900, 6), messages[:2])
    rows = [
        (n, 10 * turn, *message)
        for n, path in paths.items()
        for turn, message in enumerate(path)
    ]
    rng.shuffle(rows)
    turn_lists = [
        [{"role": role, "text": text} for role, text in path] for path in paths.values()
    ]
    pq.write_table(
        pa.table({"conv_id": list(paths), "turns": turn_lists}),
        tmp_path / "paths.parquet",
    )

    conversations_df = spark.createDataFrame(pa.table({"conv_id": list(paths)}))
    trie = build_prefix_trie(
        spark.createDataFrame(rows, TURNS_SCHEMA), conversations_df, sizes
    )
    assert_matches_sql(
        with_end_digests(trie).drop("n_tokens"),
        tmp_path,
        load_statement("prefix_nodes"),
    )
    member_lists = [members for *_, members in tuples(trie.ends)]
    assert sorted(sum(member_lists, [])) == sorted(paths)
    assert max(map(len, member_lists)) <= sizes.shard_turns


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = "x" * 3_000_000
    rows = [(1, None, None, None), (1, 5, "user", long_text), (1, 5, "user", long_text)]
    rows += [(2, 0, "user", long_text), (2, 0, "", ""), (None, 0, "user", "left out")]
    rows += [(3, 1, "", ""), (3, 2, "user", f"{long_text}!")]
    extra_columns = dict.fromkeys(["path", "depth", "step"], lit("other"))
    turns_df = spark.createDataFrame(rows, TURNS_SCHEMA).withColumns(extra_columns)
    assert tuples(shared_prefixes(turns_df)) == [
        (1, 0, None, 3, 1, 2, len(long_text), digest("")),
        (1, 1, 1, 3, 2, 2, len(long_text), digest("")),
        (1, 2, 1, 2, 1, 1, len(long_text), digest("2")),
        (1, 3, 1, 1, 0, 1, 0, digest("1")),
        (3, 2, 1, 1, 0, 1, 0, digest("3")),
    ]
    assert shared_prefixes(turns_df.limit(0)).isEmpty()


def test_handles_very_long_conversations(spark):
    columns = ["id % 2 AS conv_id", "id AS turn", "'user' AS role", "'ab' AS text"]
    nodes_df = build_prefix_trie(spark.range(40_001).selectExpr(*columns)).nodes
    assert tuples(nodes_df.filter("depth IN (0, 20000, 20001)")) == [
        (0, 0, None, 2, 1, 1, 40_000, 0),
        (0, 20_000, 0, 2, 1, 1, 2, 2),
        (0, 20_001, 0, 1, 0, 1, 0, 2),
    ]
