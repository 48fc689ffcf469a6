"""Allow or block URLs by explicit rules, falling back to path templates when no rule matches.

Each host's paths form a tree, which is generalised from the root down:

- Numbers and long hexadecimal IDs in a segment become ``{n}`` and ``{id}``.
- Sibling branches below the minimum support are merged into the wildcard ``*``.
- So are labelled branches whose fraction of bad pages does not differ significantly from that of
  their siblings. Merging branches also merges their subtrees.

A template's *purity* is its fraction of bad labels, smoothed towards that of its host, which in
turn is smoothed towards the global rate. A template is blocked when its purity reaches a threshold.
Everything runs in Spark SQL on counts aggregated by host and normalized path (``shape``).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlecast.llm.staging import materialize_parquet
from spindlecast.operators.skew import look_up
from spindlecast.sources.tables import literal_table
from spindlecast.sources.workspace import scratch_folder

# URL keywords that indicate spam, gambling, adult and advertising sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A branch needs ``min_support`` pages, and a z-score above ``distinct_z`` against its siblings,
    to avoid being merged. ``smoothing`` is the pseudocount of the prior purity. The tree has at
    most ``levels`` levels; the last treats the remainder of a deeper path as a single segment.
    """

    reject_purity: float = 0.8
    smoothing: float = 2.0
    min_support: int = 3
    distinct_z: float = 2.0
    levels: int = 8


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and ``/``, ``?`` or ``#``."""
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return _extract_url_part(url, 2)


def spam_label(words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label for unlabelled pages: true if host or path has a spam word, else null."""
    url_tokens = F.split(F.lower(F.concat("host", "path")), "[^a-z]+")
    return F.when(F.arrays_overlap(url_tokens, F.lit(list(words))), True)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    is_bad: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.

    A page's label is its matching rule's verdict, falling back to the nullable ``is_bad``. That
    expression can reference the columns of ``pages`` plus ``host`` and ``path``, which overwrite
    columns of those names. Large rule sets can be a DataFrame with the fields of :class:`Rule`.

    The longest matching rule applies; ties prefer the longer host, then block over allow.
    A null URL, or one without ``://``, gets an empty host and path and is classified as usual.
    Without any labels, no template is blocked. Duplicate rows and rows with null IDs are all
    counted and returned. URLs are never truncated, and empty input produces empty output.
    """
    parsed_df = pages.withColumns(
        {"host": extract_host("url"), "path": extract_path("url")}
    )
    if not isinstance(rules, DataFrame):
        schema = "verdict string, host string, path string"
        rules = literal_table(
            pages.sparkSession, [rule._asdict() for rule in rules], schema
        )
    parsed_df = parsed_df.select(
        "page_id", "host", "path", is_bad.cast("boolean").alias("is_bad")
    )
    host_rules = _match_host_rules(parsed_df.select("host").distinct(), rules)
    matched_rule = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    urls = (
        look_up(parsed_df, host_rules, "host")
        .withColumn("fit", matched_rule)
        .drop("rules")
    )
    urls = urls.withColumns(
        {
            "is_bad": F.coalesce(F.col("fit.verdict") == "block", "is_bad"),
            "shape": F.concat("host", _normalize_path(F.col("path"))),
        }
    )
    with scratch_folder(pages.sparkSession, "urls") as scratch_dir:
        leaves = urls.groupBy("shape").agg(
            F.count("*").alias("pages"),
            F.count("is_bad").alias("labelled"),
            F.count_if("is_bad").alias("bad"),
        )
        scored_df = look_up(
            urls,
            _build_templates(
                materialize_parquet(leaves, scratch_dir), settings, scratch_dir
            ),
            "shape",
        )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)


def _match_host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Aggregate the rules for each host and its parent domains into ``rules``, by precedence."""
    rule_name = F.concat("host", "path").alias("rule")
    rule_struct = F.struct(
        F.length(rule_name), F.length("host"), "verdict", "path", rule_name
    )
    domain_rules = rules.groupBy(F.lower("host").alias("domain")).agg(
        F.collect_set(rule_struct).alias("own")
    )
    max_domain_depth, has_invalid_verdict = rules.selectExpr(
        "max(size(split(host, '[.]')))",
        "count_if(verdict IN ('allow', 'block')) < count(*)",
    ).first()
    if has_invalid_verdict:
        raise ValueError("a rule must either allow or block")
    suffixes = F.array(
        *(F.substring_index("host", ".", -n - 1) for n in range(max_domain_depth or 1))
    )
    host_domains = hosts.withColumn("domain", F.explode(F.array_distinct(suffixes)))
    matches = (
        look_up(host_domains, domain_rules, "domain")
        .dropna(subset="own")
        .groupBy("host")
    )
    return matches.agg(
        F.sort_array(F.flatten(F.collect_list("own")), asc=False).alias("rules")
    )


def _normalize_path(path: Column) -> Column:
    masked_path = F.regexp_replace(path, "[0-9a-fA-F][0-9a-fA-F-]{15,}", "{id}")
    return F.regexp_replace(masked_path, "[0-9]+", "{n}")


def _build_templates(
    leaves: DataFrame, settings: TreeSettings, scratch_dir: str
) -> DataFrame:
    """Compute ``template`` and ``purity`` for each distinct ``shape``, one tree level at a time."""
    leaves = leaves.withColumn("segments", F.split("shape", "/", settings.levels + 1))
    prior = (F.sum("bad") + 1) / (F.sum("labelled") + 2)
    depth, prior = leaves.agg(F.max(F.size("segments")), prior).first()
    # Cap the prior so that labels skewed towards bad pages do not block unlabelled hosts.
    root_cols = {
        "template": F.col("segments")[0],
        "purity": F.lit(min(prior or 0.5, 0.5)),
    }
    active_df = _update_smoothed_purity(leaves.withColumns(root_cols), settings)
    finished_dfs = []
    for level in range(1, depth or 0):
        active_df = materialize_parquet(active_df, scratch_dir)
        finished_dfs.append(active_df.filter(F.size("segments") == level))
        active_df = _extend_templates(
            active_df.filter(F.size("segments") > level), level, settings
        )
    templates_df = reduce(DataFrame.unionByName, finished_dfs, active_df)
    return _update_smoothed_purity(templates_df, settings).select(
        "shape", "template", "purity"
    )


def _extend_templates(
    leaves: DataFrame, level: int, settings: TreeSettings
) -> DataFrame:
    """Extend each template by its next segment, or by the wildcard if that branch is merged."""
    leaves = leaves.withColumn(
        "branch", F.concat_ws("/", "template", F.col("segments")[level])
    )
    branch_stats = leaves.groupBy("template", "branch").agg(
        *(F.sum(name).alias(name) for name in ("pages", "labelled", "bad"))
    )
    parent_stats = branch_stats.groupBy("template").agg(
        F.count("*").alias("siblings"),
        F.sum("labelled").alias("all_labelled"),
        F.sum("bad").alias("all_bad"),
    )
    branch_labelled = F.col("labelled")
    sibling_labelled = F.col("all_labelled") - F.col("labelled")
    pooled_rate = F.col("all_bad") / F.col("all_labelled")
    rate_diff = (
        F.col("bad") / branch_labelled
        - (F.col("all_bad") - F.col("bad")) / sibling_labelled
    )
    variance = (
        pooled_rate * (1 - pooled_rate) * (1 / branch_labelled + 1 / sibling_labelled)
    )
    is_similar = F.when(
        (branch_labelled > 0) & (sibling_labelled > 0),
        rate_diff * rate_diff <= settings.distinct_z**2 * variance,
    )
    is_rare = (F.col("pages") < settings.min_support) & (F.col("siblings") > 1)
    merged_df = look_up(branch_stats, parent_stats, "template").filter(
        is_rare | is_similar
    )
    wildcards = merged_df.select(
        "branch", F.concat("template", F.lit("/*")).alias("wildcard")
    )
    extended_df = look_up(leaves, wildcards, "branch")
    extended_df = extended_df.withColumn("template", F.coalesce("wildcard", "branch"))
    return extended_df.drop("wildcard", "branch")


def _update_smoothed_purity(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """Recompute ``purity`` for each current template, using the inherited value as the prior."""
    weighted_prior = settings.smoothing * F.max("purity")
    purity = (F.sum("bad") + weighted_prior) / (F.sum("labelled") + settings.smoothing)
    purity_df = leaves.groupBy("template").agg(purity.alias("purity"))
    return look_up(leaves.drop("purity"), purity_df, "template")
