"""Training set configuration: URL rules, source mix and tokenizer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.llm.mixing import CorpusMix, cyclic_weights
from tillhouse.llm.token_files import TokenFiles
from tillhouse.llm.tokenizer import Vocabulary
from tillhouse.llm.urls import Rule
from tillhouse.sources.scratch import new_scratch_path

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


def plan_mix(docs: DataFrame) -> CorpusMix:
    """Build the training mix for `docs` using the configured weights and budget."""
    return CorpusMix(
        docs,
        cyclic_weights(SOURCE_WEIGHTS),
        budgets=[BUDGET_RATIO],
        max_passes=MAX_EPOCHS,
    )


def write_token_files(docs: DataFrame, output_dir: str | None = None) -> TokenFiles:
    """Write token files to a new directory, by default an application-scoped scratch path."""
    files = TokenFiles(
        docs.sparkSession, output_dir or new_scratch_path(docs.sparkSession, "corpus")
    )
    files.write(docs, Vocabulary.load(TOKENIZER_FILE), EOS_TOKEN_ID)
    return files
