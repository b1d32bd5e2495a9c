"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import get_physical_plan
from tillhouse.llm.texts import TextBatch
from tillhouse.sources.parquet import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "One",
    "Ünï ÇODE İ ΣΑΣ 😀 no\u00a0break\u2003em \u3000 wide",
    "a\x00b\x0bc\x1cd  e \n\n f",
    "the same\nthe same\n \n \nthe same",
)

# Column names that operators use internally.
CLASHING_NAMES = (
    "words size hash count copies budget verdict document fingerprint text_hash is_first label "
    "weight score row shard sections contaminated col segment host shape template"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    rng = random.Random(str(seed))

    def generate_word() -> str:
        rank = int(rng.paretovariate(0.25)) % 5000
        letters = random.Random(rank).choices(string.ascii_lowercase, k=2 + rank % 7)
        return "".join(letters) + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]

    return "".join(generate_word() for _ in range(n_words)).strip().capitalize()


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only. Return '' for null."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_text_chunk(texts: Sequence[str | None]) -> TextBatch:
    """Build a single `TextBatch` from the texts."""
    return TextBatch.of(pa.array(texts, pa.string()))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text`, the `extra_schema` columns and clashing columns."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return with_clashing_columns(create_local_df(spark, rows, schema))


def make_edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return rows with the edge-case texts, a very long text, a duplicate row and a null ID."""
    texts = [*EDGE_CASE_TEXTS, generate_prose("long", 60_000)]
    duplicate_row = (-5, generate_prose("repeated", 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_prose("no id", 40)),
    ]


def read_sample_table(data_dir: str, name: str) -> list[dict]:
    """Read a table from the data directory without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, nested loop joins or cross joins."""
    assert not re.search(
        "Python|InArrow|InPandas|NestedLoop|Cartesian", get_physical_plan(df)
    )
