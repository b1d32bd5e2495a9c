"""Classify URLs using explicit rules and a tree of path templates learned from labelled pages.

Each host's paths form a tree, which is generalised from the root down:

1. Numbers and ids inside a segment are normalised to `{n}` and `{id}`, giving the path's `shape`.
2. Sibling branches merge into `*` if they are rare, or if their bad-page rate does not differ
   significantly from that of their siblings. Significant branches merge with those of similar rate.
3. A template is rejected if its bad-page rate is high after smoothing towards its host's rate,
   which is in turn smoothed towards the global rate.

The tree is built on counts per host and shape, which are partially aggregated before the shuffle,
so a host's cost depends on its distinct shapes rather than its page count. Only built-in Spark
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.llm.corpus import lower_ascii, null_to_empty, word_count
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)(?<![0-9a-z])(?=[a-f]*+[0-9])[0-9a-f]{8,}+(?:-[0-9a-f]{4,}+)*+(?![0-9a-z])"
)
_COUNT_COLUMNS = ("pages", "labelled", "bad")


class Rule(NamedTuple):
    """A rule that matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates.

    Segments deeper than `depth` collapse into `**`. A branch is significant if it has at least
    `min_pages` pages and differs from its siblings by at least `min_z` standard errors. Significant
    branches are merged within `bands` equal-width bins of bad-page rate. `smoothing` is the weight
    of the prior rate, in labelled pages.
    """

    depth: int = 4
    min_pages: int = 5
    min_z: float = 3.0
    bands: int = 4
    smoothing: float = 4.0
    max_bad_share: float = 0.7


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `bad_share` per row.

    `is_bad` is the page label, null for unlabelled pages. The longest matching rule sets the
    verdict; ties go to the longer host, then to a block rule. If no rule matches, a page is blocked
    when its template is rejected.

    The host follows the first `://` and is ASCII-lowercased, and the path ends before any `?` or
    `#`. Both are empty for a null URL or one without `://`. Duplicate rows are all counted and each
    gets a verdict. Without any labels, no template is rejected.
    """
    templates = learn_templates(pages, is_bad, settings)
    parsed_urls = _with_url_parts(pages.select("page_id", "url"))
    template_verdict = when(
        col("bad_share") > settings.max_bad_share, "block"
    ).otherwise("allow")
    return (
        join_lookup(parsed_urls, templates, ["host", "shape"], "left")
        .withColumn("fit", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            "fit.rule",
            coalesce("fit.verdict", template_verdict).alias("verdict"),
            "template",
            "bad_share",
        )
    )


def learn_templates(
    pages: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return the `template` and its smoothed `bad_share` for each `host` and path `shape`."""
    parsed_urls = _with_url_parts(pages.select("url", is_bad.alias("is_bad")))
    shapes = materialize(
        parsed_urls.groupBy("host", "shape")
        .agg(
            count("*").alias("pages"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        .withColumns({"segments": split("shape", "/"), "template": lit("")})
    )
    # A path begins with a slash, so its first segment is the root.
    max_depth, global_bad_rate = shapes.agg(
        zeroifnull(F.max(size("segments")) - 1),
        zeroifnull(try_divide(F.sum("bad"), F.sum("labelled"))),
    ).first()
    for level in range(1, min(max_depth, settings.depth) + 1):
        shapes = _extend_templates(
            shapes.withColumn("segment", get("segments", level)), settings
        )
    wildcard_suffix = when(size("segments") - 1 > settings.depth, "**")
    shapes = shapes.withColumn("template", concat_ws("/", "template", wildcard_suffix))

    def smooth_rate(prior: Column) -> Column:
        weight = settings.smoothing
        return (col("bad") + weight * prior) / (col("labelled") + weight)

    host_priors = _sum_counts(shapes, "host").select(
        "host", smooth_rate(lit(global_bad_rate)).alias("prior")
    )
    template_rates = join_lookup(
        _sum_counts(shapes, "host", "template"), host_priors, ["host"]
    ).select("host", "template", smooth_rate(col("prior")).alias("bad_share"))
    scored_shapes = join_lookup(
        shapes, materialize(template_rates), ["host", "template"]
    )
    return scored_shapes.select("host", "shape", "template", "bad_share")


def is_junk_page(
    html: Column, *, min_words: int = 60, max_symbols_per_word: float = 0.2
) -> Column:
    """Flag pages whose tag-stripped text has too few words or too many symbols; null for null."""
    text = regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " ")

    def is_junk_text(stripped: Column) -> Column:
        symbol_count = regexp_count(stripped, lit(r"[#*$%&|]"))
        return word_count(stripped) < greatest(
            lit(min_words), symbol_count / max_symbols_per_word
        )

    # Bind the text to a lambda variable so the tags are stripped only once.
    return when(html.isNotNull(), transform(array(text), is_junk_text)[0])


def _with_url_parts(pages: DataFrame) -> DataFrame:
    url = null_to_empty("url")
    return (
        pages.withColumn(
            "host", lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
        )
        .withColumn("path", regexp_extract(url, _HOST_AND_PATH_PATTERN, 2))
        .withColumn("shape", regexp_replace("path", _HEX_ID_PATTERN, "{id}"))
        .withColumn("shape", regexp_replace("shape", "[0-9]+", "{n}"))
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple[int, int, bool]:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(
            lower_ascii(lit(f".{rule.host}"))
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        result = struct(name.alias("rule"), verdict.alias("verdict"))
        return when(host_matches & col("path").startswith(rule.path), result)

    matches = map(match_rule, sorted(rules, key=precedence, reverse=True))
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _sum_counts(shapes: DataFrame, *keys: str, prefix: str = "") -> DataFrame:
    return shapes.groupBy(*keys).agg(
        *[F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]
    )


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each shape's `template` with the branch that its `segment` is assigned to."""
    node_keys = ["host", "template"]
    active_shapes = shapes.filter(isnotnull("segment"))
    children = join_lookup(
        _sum_counts(active_shapes, *node_keys, "segment").filter(
            col("pages") >= settings.min_pages
        ),
        _sum_counts(active_shapes, *node_keys, prefix="node_"),
        node_keys,
    )
    labelled, bad = col("labelled"), col("bad")
    sibling_labelled = col("node_labelled") - labelled
    pooled_rate = try_divide("node_bad", "node_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * labelled
        * try_divide(sibling_labelled, "node_labelled")
    )
    is_significant = (variance > 0) & (
        (bad - pooled_rate * labelled) ** 2 >= settings.min_z**2 * variance
    )
    rate_bin = least(
        floor(settings.bands * try_divide(bad, labelled)), lit(settings.bands - 1)
    )
    is_only_child = col("pages") == col("node_pages")
    retained_children = materialize(
        children.filter(is_significant | is_only_child).select(
            *node_keys, "segment", rate_bin.alias("band")
        )
    )
    merged_name = format_string("{%s,+%d}", F.min("segment"), count("*") - 1)
    name = when(count("*") == 1, F.min("segment")).otherwise(merged_name)
    escaped_name = replace(name, lit("*"), lit("%2A"))
    branch_names = retained_children.groupBy(*node_keys, "band").agg(
        escaped_name.alias("branch")
    )
    branches = join_lookup(retained_children, branch_names, [*node_keys, "band"]).drop(
        "band"
    )
    branch = when(isnotnull("segment"), coalesce("branch", lit("*")))
    return materialize(
        join_lookup(shapes, branches, [*node_keys, "segment"], "left")
        .withColumn("template", concat_ws("/", "template", branch))
        .drop("segment", "branch")
    )
