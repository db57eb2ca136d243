"""Block URLs using explicit rules and path templates learned from labelled examples.

The paths of each host form a tree with one level per segment. Variable segments become wildcards,
sibling branches with statistically indistinguishable labels are merged, and a template is rejected
if its purity (the rate of bad labels, smoothed along the path from the root) is high.

Each node is identified by a cumulative hash of its segments, so all levels are processed at once and
the number of shuffles is independent of depth. Hosts are only used in aggregations and lookup joins,
so heavy skew toward one host is tolerated. Only built-in expressions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.llm.columns import null_to_empty, pack, unpack
from starcast.operators.joins import lookup_join, task_count
from starcast.sources.scratch import materialize, materialize_and_measure

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Match a UUID or long hexadecimal digest, and a number that is not part of a percent escape.
_IDENTIFIER = r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}"
_NUMBER = r"(?<!%|%\p{XDigit})[0-9]+"

SEGMENTS_PER_TASK = 1_000_000

_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for each step of template learning."""

    # A level of a host is variable if it has at least this many distinct segments. Segments with
    # at most 1 / min_variants of the level's URLs become wildcards.
    min_variants: int = 12
    # A branch with at least this many labels is tested against its siblings instead of becoming a wildcard.
    min_branch_labels: int = 3
    # Siblings are merged unless their bad-label rates differ by more than this many standard errors.
    max_z_score: float = 2.0
    # Weight, in pseudo-counts, of the prior estimated from the rest of a node's parent.
    smoothing: float = 2.0
    # Minimum purity, and minimum label count after merging, required to reject a template.
    min_purity: float = 0.8
    min_labels: int = 5


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase ASCII letters."""
    host = F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def learn_templates(
    urls: DataFrame, is_bad: Column, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn ``host, shape, template, merged_template, n_labelled, purity, rejected`` from ``url`` values.

    ``is_bad`` is the row's label, or null if unlabelled. ``shape`` is the path with identifiers and
    numbers replaced by ``{id}`` and ``{n}``, and ``template`` replaces variable segments with ``*``.
    ``merged_template`` is the template after merging, and ``n_labelled`` is the label count of that
    merged template. Rows are not deduplicated before counting. URLs without a host are ignored.
    """
    shapes = urls.select(
        extract_host("url").alias("host"),
        _normalize_path("url").alias("shape"),
        is_bad.alias("bad"),
    )
    shapes = shapes.filter("host != ''").groupBy("host", "shape")
    shapes = shapes.agg(F.count("*"), F.count("bad"), F.count_if("bad")).toDF(
        "host", "shape", *_COUNT_COLUMNS
    )
    shapes, metrics = materialize_and_measure(
        shapes, segments=F.sum(F.size(F.split("shape", "/")))
    )
    # The session's shuffle partitions are sized for the full crawl, and the tree is far smaller.
    n_partitions = task_count(
        urls.sparkSession, metrics["segments"] or 0, SEGMENTS_PER_TASK
    )

    shapes = materialize(
        _with_wildcards(shapes, settings, n_partitions).coalesce(n_partitions)
    )
    templates = materialize(_totals(shapes, "host", "template").coalesce(n_partitions))
    merged = materialize(
        _merge_similar_branches(templates, settings, n_partitions).coalesce(
            n_partitions
        )
    )
    is_rejected = (F.col("purity") >= settings.min_purity) & (
        F.col("n_labelled") >= settings.min_labels
    )
    scored = _with_purity(merged, settings).withColumn("rejected", is_rejected)
    return materialize(
        lookup_join(
            shapes.drop(*_COUNT_COLUMNS), scored, ["host", "template"]
        ).coalesce(n_partitions)
    )


def extend_templates(templates: DataFrame, urls: DataFrame) -> DataFrame:
    """Add the shapes of new ``url`` values that match a learned template, so it also classifies them.

    A segment that appears in none of the host's templates at that depth is treated as a wildcard.
    Nothing is retrained: null, already known and unmatched URLs add no rows, and duplicates add only one.
    """
    shapes = urls.select(
        extract_host("url").alias("host"), _normalize_path("url").alias("shape")
    ).distinct()
    new_shapes = shapes.join(templates, ["host", "shape"], "left_anti")
    exploded = _steps(
        new_shapes.withColumns(dict.fromkeys(_COUNT_COLUMNS, F.lit(0))),
        F.split("shape", "/"),
    )

    verdicts = templates.drop("shape").distinct()
    known = verdicts.select(
        "host", F.posexplode(F.split("template", "/")).alias("depth", "segment")
    )
    exploded = lookup_join(
        exploded,
        known.distinct().withColumn("renamed", F.col("segment")),
        known.columns,
    )
    candidates = _build_path_strings(
        exploded.fillna({"renamed": "*"}), "template"
    ).drop(*_COUNT_COLUMNS)
    return materialize(
        templates.unionByName(
            lookup_join(candidates, verdicts, ["host", "template"], "inner")
        )
    )


def classify_urls(
    urls: DataFrame, templates: DataFrame, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host, path, rule, verdict, template, purity`` for each ``url``.

    The longest matching rule determines the verdict, with ties going to the first in ``rules``.
    If none matches, ``rule`` is null and the URL is blocked if :func:`learn_templates` rejected its
    template. URLs that are null or lack ``://`` have an empty host and path and are allowed, as are
    URLs whose shape is not in ``templates``; see :func:`extend_templates` for URLs seen after training.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    parsed = pack(
        urls,
        host=extract_host("url"),
        path=extract_path("url"),
        shape=_normalize_path("url"),
    )

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_rule = F.lit(None).cast("struct<rule string, verdict string>")
    matched_rule = F.coalesce(*map(match_rule, sorted_rules), no_rule)
    template_verdict = F.when(F.col("rejected"), "block").otherwise("allow")
    classified = lookup_join(parsed, templates, ["host", "shape"]).withColumns(
        {
            "rule": matched_rule["rule"],
            "verdict": F.coalesce(matched_rule["verdict"], template_verdict),
        }
    )
    return unpack(classified, "host", "path", "rule", "verdict", "template", "purity")


def _normalize_path(url: str) -> Column:
    return F.regexp_replace(
        F.regexp_replace(extract_path(url), _IDENTIFIER, "{id}"), _NUMBER, "{n}"
    )


def _with_wildcards(
    shapes: DataFrame, settings: TreeSettings, n_partitions: int
) -> DataFrame:
    exploded = _steps(shapes, F.split("shape", "/"))
    segments = materialize(
        _totals(exploded, "host", "depth", "segment").coalesce(n_partitions)
    )
    levels = segments.groupBy("host", "depth").agg(
        F.count("*").alias("width"), F.sum("n_urls").alias("size")
    )
    variable_segments = lookup_join(
        segments, levels, ["host", "depth"], "inner"
    ).filter(
        (F.col("width") >= settings.min_variants)
        & (F.col("n_urls") * settings.min_variants <= F.col("size"))
        & (F.col("n_labelled") < settings.min_branch_labels)
    )
    renames = variable_segments.select(
        "host", "depth", "segment", F.lit("*").alias("renamed")
    )
    return _build_path_strings(
        lookup_join(exploded, renames, ["host", "depth", "segment"]), "template"
    )


def _merge_similar_branches(
    templates: DataFrame, settings: TreeSettings, n_partitions: int
) -> DataFrame:
    """Merge each branch into its most-labelled sibling with the same majority label, subject to a z-test."""
    exploded = _with_nodes(_steps(templates, F.split("template", "/")))
    branches = _totals(exploded, "host", "parent", "segment")
    branches = branches.filter(
        F.col("n_labelled") >= max(settings.min_branch_labels, 1)
    )
    branches = materialize(
        branches.selectExpr("*", "2 * n_bad > n_labelled AS mostly_bad").coalesce(
            n_partitions
        )
    )
    sibling_keys = ["host", "parent", "mostly_bad"]
    leaders = branches.groupBy(sibling_keys).agg(
        F.expr("max(struct(n_labelled, n_bad, segment)) AS leader")
    )

    n, bad, leader_n, leader_bad = map(
        F.col, ("n_labelled", "n_bad", "leader.n_labelled", "leader.n_bad")
    )
    pooled_rate = (bad + leader_bad) / (n + leader_n)
    variance = pooled_rate * (1 - pooled_rate) * (1 / n + 1 / leader_n)
    is_similar = (
        bad / n - leader_bad / leader_n
    ) ** 2 <= settings.max_z_score**2 * variance
    renames = lookup_join(branches, leaders, sibling_keys, "inner").filter(is_similar)
    renames = renames.select(
        "host", "parent", "segment", F.col("leader.segment").alias("renamed")
    )
    return _build_path_strings(
        lookup_join(exploded, renames, ["host", "parent", "segment"]), "merged_template"
    )


def _with_purity(merged: DataFrame, settings: TreeSettings) -> DataFrame:
    """Compute each template's purity by smoothing down from a 0.5 root prior, counting each label once."""
    # Append two nodes to the merged path: one for all templates that end there, and one for this template.
    segments = F.concat(
        F.split("merged_template", "/"), F.array(F.lit("/"), F.col("template"))
    )
    exploded = _with_nodes(_steps(merged, segments))
    nodes = lookup_join(
        exploded.drop(*_COUNT_COLUMNS),
        _totals(exploded, "host", "node"),
        ["host", "node"],
    )
    paths = _assemble_paths(nodes, "n_labelled", "n_bad")

    def subtract_child_counts(node: Column, index: Column) -> Column:
        child = F.get("steps", index + 1)
        fields = ("n_labelled", "n_bad")
        return F.struct(
            *(
                (node[name] - F.coalesce(child[name], F.lit(0))).alias(name)
                for name in fields
            )
        )

    def update_prior(prior: Column, counts: Column) -> Column:
        return (counts["n_bad"] + settings.smoothing * prior) / (
            counts["n_labelled"] + settings.smoothing
        )

    purity = F.aggregate(
        F.transform("steps", subtract_child_counts), F.lit(0.5), update_prior
    )
    n_labelled = F.element_at("steps", -2)["n_labelled"].alias("n_labelled")
    return paths.select(
        "host", "template", "merged_template", n_labelled, purity.alias("purity")
    )


def _totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))


def _steps(paths: DataFrame, segments: Column) -> DataFrame:
    """Explode paths into one row per segment. Only the first holds the source row, so size stays linear."""
    with_ids = paths.withColumn("path_id", F.xxhash64(segments))
    exploded = with_ids.select("*", F.posexplode(segments).alias("depth", "segment"))
    source_row = F.when(F.col("depth") == 0, F.struct(*paths.columns))
    return exploded.select(
        "path_id",
        "host",
        "depth",
        "segment",
        *_COUNT_COLUMNS,
        source_row.alias("whole"),
    )


def _with_nodes(exploded: DataFrame) -> DataFrame:
    segment_hash = F.xxhash64("depth", "segment")
    node_id = F.bit_xor(segment_hash).over(
        Window.partitionBy("host", "path_id").orderBy("depth")
    )
    return exploded.withColumn("node", node_id).withColumn(
        "parent", F.col("node").bitwiseXOR(segment_hash)
    )


def _assemble_paths(exploded: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Invert :func:`_steps`, collecting each segment's ``value_cols`` into the ``steps`` array."""
    sorted_steps = F.sort_array(F.collect_list(F.struct("depth", *value_cols)))
    paths = exploded.groupBy("host", "path_id").agg(
        F.max("whole").alias("whole"), sorted_steps.alias("steps")
    )
    return paths.select("whole.*", "steps")


def _build_path_strings(exploded: DataFrame, output_col: str) -> DataFrame:
    paths = _assemble_paths(exploded, F.coalesce("renamed", "segment").alias("segment"))
    return paths.withColumn(output_col, F.array_join("steps.segment", "/")).drop(
        "steps"
    )
