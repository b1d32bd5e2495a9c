"""Finds benchmark passages in a corpus by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each sequence of `span` words is fingerprinted by its minimum k-gram hash. Identical sequences have
the same fingerprint, so joining corpus and benchmark on it finds every shared sequence using only
about a quarter of the k-grams. Each hit is then extended to the full windows that selected it,
and those are compared word for word, so hash collisions do not affect the result.

The corpus is scanned once, using only built-in Spark functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    null_to_empty,
    join_document_results,
)
from tillhouse.operators import bloom
from tillhouse.operators.joins import get_broadcast_limit, fits_broadcast, measure
from tillhouse.sources.scratch import materialize

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())

# Items shorter than a window are matched using the longest of these spans that fits in the item.
_SHORT_SPANS = (1, 3, 7)
_MAX_WINDOW_WORDS = 62


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """Find the passages in each document that match a benchmark window.

    `benchmark` has `item_id` and `text`. A window is `window_words` consecutive words of an item,
    or the whole item if it is shorter. Matching ignores ASCII punctuation and the case of A-Z.

    Returns `doc_id`, `text_hash`, `n_words`, `n_hit` (the number of words in any matched window),
    `passages` (those words as zero-based, half-open ranges), `item_ids` (sorted strings) and
    `contaminated` (true if at least one word in `one_word_in` is matched).

    Null and empty texts have no words, in either input. Documents are deduplicated by id and
    text, and a null id is a valid key. Duplicate item ids are listed once; items with a null id
    still match but are not listed. With an empty benchmark, no document is contaminated.
    """
    if not 1 <= window_words <= _MAX_WINDOW_WORDS:
        raise ValueError(f"window_words must be between 1 and {_MAX_WINDOW_WORDS}")
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    spans = sorted(row.span for row in windows.select("span").distinct().collect())
    fingerprints = _fingerprint_documents(docs, spans or [window_words], window_words)
    matches = _extend_hits(
        _match_fingerprints(fingerprints, windows), windows, window_words
    )

    hit_words = flatten(
        transform("occurrences", lambda hit: sequence(hit.first, hit.last))
    )
    n_hit = F.size("hit_words").cast("bigint")
    return (
        matches.groupBy(*DOCUMENT_KEY, "n_words")
        .agg(
            collect_set("occurrence").alias("occurrences"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn("hit_words", sort_array(array_distinct(hit_words)))
        .select(
            *DOCUMENT_KEY,
            "n_words",
            n_hit.alias("n_hit"),
            _to_ranges(col("hit_words")).alias("passages"),
            "item_ids",
            ((n_hit > 0) & (one_word_in * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: int
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all input columns."""
    results = find_contamination(docs, benchmark, **settings)
    flagged = materialize(
        results.filter("contaminated").select(*DOCUMENT_KEY, "contaminated")
    )
    return (
        join_document_results(docs, flagged)
        .filter(isnull("contaminated"))
        .select("document.*")
    )


def _words() -> Column:
    """Split `text` into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    normalised = translate(
        null_to_empty("text"),
        string.ascii_uppercase + _SEPARATORS,
        string.ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalised, " "), "")


def _winnow_spans(
    tokenised: DataFrame, spans: Sequence[int], *, new_choices_only: bool
) -> DataFrame:
    """Return the start position (`first`) and `fingerprint` of each sequence of `span` words.

    With `new_choices_only`, a fingerprint is emitted only when the k-gram entering or leaving the
    sequence has the minimum hash, so each one covers at most `stretches` consecutive positions.
    Every text emits a fingerprint at position 0, however short it is.

    The k-grams are computed as columns over exploded positions, because Spark generates code for
    those but interprets higher-order array functions. Repeated selections are dropped with a
    generator, because a filter would be pushed down below the hashes and recompute them.
    """
    first = col("first")
    gram_hashes, selections = {}, []
    for span in spans:
        gram_size = (span + 1) // 2
        n_grams = span - gram_size + 1
        names = [f"gram_{span}_{offset}" for offset in range(n_grams + 1)]
        for offset, name in enumerate(names):
            shifted = [shiftleft(f"hash_{offset + i}", i) for i in range(gram_size)]
            gram_hashes[name] = reduce(
                lambda left, right: left.bitwiseXOR(right), shifted
            )
        outgoing_gram, *span_grams = map(col, names)
        selection = struct(
            lit(span).alias("span"),
            lit(n_grams).alias("stretches"),
            reduce(least, span_grams).alias("fingerprint"),
        )
        is_new = (first == 0) | (least(outgoing_gram, span_grams[-1]) == least(*names))
        should_emit = is_new if new_choices_only else lit(True)
        selections.append(when(should_emit, array(selection)).otherwise(array()))

    # Start one word before the sequence to include the outgoing k-gram.
    word_hashes = {
        f"hash_{offset}": coalesce(get("hashes", first + (offset - 1)), lit(0))
        for offset in range(max(spans) + 1)
    }
    last_start = greatest(F.size("hashes") - min(spans), lit(0))
    return (
        tokenised.withColumn("hashes", transform("words", lambda word: xxhash64(word)))
        .withColumn("first", explode(sequence(lit(0), last_start)))
        .withColumns(word_hashes)
        .withColumns(gram_hashes)
        .select(*tokenised.columns, first, inline(reduce(concat, selections)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct windows, with the fingerprint of their first `span` words."""
    spans = [*[span for span in _SHORT_SPANS if span < window_words], window_words]
    items = benchmark.select(col("item_id").cast("string"), _words().alias("words"))
    first = col("first")
    length = least(F.size("words"), lit(window_words))
    item_span = coalesce(*[when(length >= span, span) for span in reversed(spans)])
    window = array_join(F.slice("words", first + 1, length), " ")
    return (
        _winnow_spans(items, spans, new_choices_only=False)
        .filter((col("span") == item_span) & (first + length <= F.size("words")))
        .select(
            "item_id",
            "span",
            "fingerprint",
            length.alias("length"),
            window.alias("window"),
        )
        .distinct()
    )


def _fingerprint_documents(
    docs: DataFrame, spans: Sequence[int], window_words: int
) -> DataFrame:
    """Return document fingerprints, each with `context` words covering its candidate windows."""
    tokenised = docs.select(*document_key(), _words().alias("words"))
    context = F.slice("words", col("first") + 1, col("stretches") + window_words - 1)
    return (
        _winnow_spans(tokenised, spans, new_choices_only=True)
        .withColumns({"n_words": F.size("words").cast("bigint"), "context": context})
        .drop("words")
    )


def _match_fingerprints(fingerprints: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the fingerprints that match a benchmark window, plus each document's first one.

    Adds `lengths`, a bitmask of the matching window lengths. If the benchmark fingerprints are too
    large to broadcast, prefilter with a Bloom filter capped at the broadcast limit, so that few
    non-matching rows are shuffled. Adaptive query execution handles skewed join keys.
    """
    length_bit = call_function("shiftleft", lit(1).cast("bigint"), col("length"))
    lookup = windows.groupBy("span", "fingerprint").agg(
        bit_or(length_bit).alias("lengths")
    )
    size = measure(lookup)
    limit = get_broadcast_limit(windows.sparkSession)
    is_first = col("first") == 0
    if size.bytes <= limit:
        lookup = broadcast(lookup)
    elif (
        n_blocks := min(
            bloom.required_block_count(size.rows), limit // bloom.BYTES_PER_BLOCK
        )
    ) > 0:
        blocks = materialize(bloom.build(lookup, "fingerprint", n_blocks))
        probed = bloom.probe(fingerprints, "fingerprint", blocks, n_blocks, "may_hit")
        fingerprints = probed.filter(col("may_hit") | is_first)
    joined = fingerprints.join(lookup, ["span", "fingerprint"], "left")
    return joined.filter(isnotnull("lengths") | is_first)


def _extend_hits(hits: DataFrame, windows: DataFrame, window_words: int) -> DataFrame:
    """Return each verified window `occurrence` and its `item_id`, at least one row per document."""
    shift, length = col("shift"), col("length")
    lengths = F.filter(
        sequence(lit(1), lit(window_words)),
        lambda n_words: getbit("lengths", n_words) == 1,
    )
    shifts = when(length.isNotNull(), sequence(lit(0), col("stretches") - 1))
    # Give unmatched rows synthetic join keys that match no window. Null keys would all be
    # shuffled to one partition and cause skew.
    window = coalesce(
        array_join(F.slice("context", shift + 1, length), " "),
        concat_ws("#", lit(""), *DOCUMENT_KEY),
    )
    candidates = (
        hits.withColumn("length", explode_outer(lengths))
        .withColumn("shift", explode_outer(shifts))
        .select(
            *DOCUMENT_KEY,
            "n_words",
            (col("first") + shift).alias("first"),
            window.alias("window"),
        )
    )
    items = windows.select("window", "length", "item_id")
    items = broadcast(items) if fits_broadcast(items) else items
    joined = candidates.join(items, "window", "left")
    occurrence = struct("first", (col("first") + length - 1).alias("last"))
    return joined.withColumn("occurrence", when(length.isNotNull(), occurrence))


def _to_ranges(positions: Column) -> Column:
    """Collapse sorted, distinct integers into half-open ranges of consecutive values."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            positions,
            lambda value, idx: ~get(positions, idx + step).eqNullSafe(value + step),
        )

    return zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda first, last: struct(first.alias("start"), (last + 1).alias("end")),
    )
