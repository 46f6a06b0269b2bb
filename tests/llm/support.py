"""Small test corpora. All texts are synthetic."""

import random
from functools import cache

from tokenizers import Tokenizer

from rosterloom.llm.tokens import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"

# Inputs that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 !!!",
    "Ünïcödé ΟΔΥΣΣΕΥΣ İstanbul 你好 😀",
    "e\u0301 \u0301a J\u030c no\u00a0break line\u2028end\x1cfield\x00nul",
    "it's <|endoftext|>done<|ENDOFTEXT|> ' s .'s",
]


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        num_partitions
    )


def generate_words(num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 11))) for _ in range(num_words)
    ]


def generate_text(num_words, seed, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate a line of space-separated random words."""
    return " ".join(generate_words(num_words, seed, alphabet))


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def plain_ids(text, name=WORD_TOKENIZER):
    """Return reference token IDs by encoding the full text directly with the tokenizer."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
