"""Groups near-duplicate documents by SimHash (Charikar, 2002).

Texts are read once and never shuffled for the similarity search. Fingerprints are deduplicated
first, so the cost of a group depends on its distinct fingerprints rather than its row count.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    isnotnull,
    isnull,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillhouse.llm.corpus import DOCUMENT_KEY, document_key, join_document_results
from tillhouse.llm.pigeonhole import link_fingerprints
from tillhouse.llm.texts import (
    TextBatch,
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    make_text_udf,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

SEED = 42

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)


def fingerprint_texts(texts: TextBatch, shingle_words: int) -> dict[str, np.ndarray]:
    """Compute each text's `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    Shingles are consecutive words, ASCII-lowercased and joined by spaces. A text with fewer than
    `shingle_words` words is a single shingle, and a text with no words has fingerprint 0.
    """
    words = texts.lowered().runs()
    all_words = list_array(words.values, np.array([0, len(words.values)]))
    joined = pc.binary_join(all_words, pa.scalar(b" ", pa.large_binary()))[0].as_py()
    word_starts = lengths_to_offsets(words.ends - words.starts + 1)

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_idx = parent_indices(n_shingles)
    first_word_idx = concat_ranges(words.bounds[:-1], n_shingles)
    starts = word_starts[first_word_idx]
    ends = word_starts[first_word_idx + widths[text_idx]] - 1
    shingles = (
        joined[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_word_idx)
    )

    fingerprint_bytes = np.empty((len(texts), 8), np.uint8)
    for byte_idx, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        byte_counts = np.bincount(
            256 * text_idx + byte_values, minlength=256 * len(texts)
        )
        bit_counts = byte_counts.reshape(-1, 256) @ _BYTE_TO_BITS
        fingerprint_bytes[:, byte_idx] = np.packbits(
            2 * bit_counts > n_shingles[:, None], axis=1
        ).ravel()
    return {"fingerprint": fingerprint_bytes.view("<i8").ravel()}


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints within Hamming distance `max_distance` are linked into connected components.
    `component_id` is the smallest id in the row's component, and `is_first` flags that document.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows each get
    a result. Null ids sort last, so `component_id` is null only if the component has no other id.
    """
    compute = partial(fingerprint_texts, shingle_words=shingle_words)
    simhash = make_text_udf(docs.sparkSession, compute, "fingerprint bigint")("text")
    fingerprints = materialize(
        docs.select(*document_key(), simhash["fingerprint"].alias("fingerprint"))
    )

    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n_rows")
        )
    )
    edges = link_fingerprints(distinct_fingerprints.select("fingerprint"), max_distance)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    # Most documents form singleton components, so leave them out of the lookup table.
    duplicate_groups = materialize(
        join_lookup(distinct_fingerprints, components, ["fingerprint"], "left")
        .filter(isnotnull("component") | (col("n_rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    min_key = F.min("first")
    canonical_docs = duplicate_groups.groupBy("component").agg(
        min_key["doc_id"].alias("first_id"), min_key["text_hash"].alias("first_hash")
    )
    component_lookup = join_lookup(
        duplicate_groups.drop("first"), materialize(canonical_docs), ["component"]
    )

    is_singleton = isnull("component")
    is_first = equal_null("doc_id", "first_id") & (
        col("text_hash") == col("first_hash")
    )
    return join_lookup(fingerprints, component_lookup, ["fingerprint"], "left").select(
        *fingerprints.columns,
        when(is_singleton, col("doc_id"))
        .otherwise(col("first_id"))
        .alias("component_id"),
        (is_singleton | is_first).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the first row of each `find_near_duplicates` component, with all its columns.

    Ties between rows with the same id and text are broken by the lowest hash of all columns.
    """
    duplicate_keys = materialize(
        find_near_duplicates(docs, **options)
        .groupBy(*DOCUMENT_KEY, "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
        .drop("count")
    )
    flagged = join_document_results(docs, duplicate_keys)
    deduplicated = flagged.filter(isnull("is_first")).select("document")
    if not duplicate_keys.filter("is_first").isEmpty():
        lowest_hash_doc = min_by("document", xxhash64(to_json("document"))).alias(
            "document"
        )
        resolved_ties = (
            flagged.filter("is_first").groupBy(*DOCUMENT_KEY).agg(lowest_hash_doc)
        )
        deduplicated = deduplicated.union(resolved_ties.select("document"))
    return deduplicated.select("document.*")
