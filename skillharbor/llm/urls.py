"""URL filtering by rules and by a tree of path templates, in built-in expressions only.

Each host's paths form a tree of segments. Numbers and identifiers are wildcards from the start. Going down
level by level, a branch keeps its name only if its labels differ significantly from its parent's; all other
branches merge into one wildcard, and their subtrees with them. Each node's share of bad labels is smoothed
towards its parent's, and a URL is rejected if its leaf is pure enough.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillharbor.llm.frames import workspace
from skillharbor.operators.skew import lookup_join
from skillharbor.runtime import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
# Words of adult, gambling, pharmacy and advertising sites.
SPAM_WORDS = "adult ads bets betting casino escort jackpot pills poker porn spam viagra xxx".split()
MIN_TITLE_LETTER_SHARE = 0.7
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER = (
    r"(?<![0-9A-Za-z])(?=[-0-9a-fA-F]*[0-9])[0-9a-fA-F][-0-9a-fA-F]{15,}(?![0-9A-Za-z])"
)
_NODE_KEY = ["host", "template"]


@dataclass(frozen=True)
class TreeSettings:
    """How the tree of templates grows and judges.

    A branch needs ``min_labels`` labels and a distance of ``min_z`` standard errors from its parent to stay
    apart. Everything below ``max_depth`` is one last segment. A parent's purity counts as ``smoothing`` labels,
    and ``prior`` stands for the parent of all hosts. Templates of ``max_purity`` or more are rejected.
    """

    min_labels: int = 5
    min_z: float = 2.0
    max_depth: int = 6
    smoothing: float = 2.0
    prior: float = 0.2
    max_purity: float = 0.75


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def looks_like_spam(url: Column, html: Column) -> Column:
    """A weak label for crawls without reviewed ones: a spam word in the host or title, or a title of symbols.

    Pages without a title stay unlabelled.
    """
    title = F.nullif(
        F.trim(F.regexp_extract(html, r"(?i)<title[^<>]*>([^<]*)", 1)), F.lit("")
    )
    has_word = F.concat_ws(" ", extract_host(url), title).rlike(
        rf"(?i)(?<!\p{{L}})({'|'.join(SPAM_WORDS)})(?!\p{{L}})"
    )
    letters = F.length(F.regexp_replace(title, r"[^\p{L}\p{M}\p{N} ]", ""))
    return F.when(
        title.isNotNull(),
        has_word | (letters < MIN_TITLE_LETTER_SHARE * F.length(title)),
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    label: Column,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Judge each ``url``. One stored row per row of ``pages``: page_id, host, path, rule, verdict, template, purity.

    A rule (RULE_SCHEMA) fits its host and all subdomains if the URL's path starts with its own. The longest rule
    decides, and of equally long ones a blocking one. Without a rule the tree decides. It learns from ``label``
    (true for a bad page, null if unknown) and from the rules' verdicts, which take precedence. A null URL, or one
    without ``://``, has an empty host and path. Rules without a host or verdict are ignored. Repeated rows each
    count and get equal results, other columns are ignored, and an empty table gives no rows.
    """
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        label.alias("bad"),
    )
    shape = F.regexp_replace(
        F.regexp_replace("path", _IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    with workspace(pages.sparkSession) as scratch:
        ruled = _with_rules(materialize(parsed), rules)
        ruled = materialize(
            ruled.withColumns(
                {"bad": F.coalesce(F.col("ruling") == BLOCK, "bad"), "shape": shape}
            )
        )
        judged = lookup_join(
            ruled, _build_template_tree(ruled, settings), ["host", "shape"]
        )
        verdict = F.coalesce(
            "ruling",
            F.when(F.col("purity") >= settings.max_purity, BLOCK).otherwise(ALLOW),
        )
        columns = (
            "page_id",
            "host",
            "path",
            "rule",
            verdict.alias("verdict"),
            "template",
            "purity",
        )
        return scratch.keep(judged.select(*columns))


def _with_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the deciding ``rule`` and its ``ruling``. Each distinct host looks up its domains only once."""
    domain = _lower_ascii(F.col("host"))
    prefix = F.coalesce("path", F.lit(""))
    name = F.concat(domain, prefix)
    rule = F.struct(
        F.length(name),
        F.col("verdict").alias("ruling"),
        name.alias("rule"),
        prefix.alias("prefix"),
    )
    listed = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        domain.alias("domain"), rule.alias("rule")
    )
    most_labels = listed.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(
            *(F.substring_index("host", ".", -n) for n in range(1, most_labels + 1))
        )
    )
    hosts = pages.select("host").distinct().withColumn("domain", F.explode(domains))
    ranked = F.sort_array(F.collect_set("rule"), asc=False).alias("rules")
    by_host = materialize(
        lookup_join(hosts, listed, "domain").groupBy("host").agg(ranked)
    )
    best = F.get(
        F.filter(
            "rules", lambda candidate: F.col("path").startswith(candidate["prefix"])
        ),
        0,
    )
    decided = lookup_join(pages, by_host, "host", "left").withColumn("best", best)
    return decided.select(*pages.columns, "best.rule", "best.ruling")


def _build_template_tree(pages: DataFrame, settings: TreeSettings) -> DataFrame:
    """The leaf ``template`` and its ``purity`` for each host and shape of path."""
    shapes = pages.groupBy("host", "shape").agg(
        F.count("bad").alias("labels"), F.count_if("bad").alias("bad")
    )
    segments = F.split(
        F.regexp_replace("shape", "^/+|/+$", ""), "/+", settings.max_depth
    )
    start = {
        "segments": segments,
        "template": F.lit(""),
        "purity": F.lit(settings.prior),
    }
    walked = materialize(shapes.withColumns(start))
    depth = walked.agg(F.max(F.size("segments"))).first()[0] or 0
    for level in range(depth):
        stepping = walked.withColumn(
            "segment", F.coalesce(F.get("segments", level), F.lit(""))
        )
        moved = lookup_join(
            stepping.drop("purity"),
            _build_branches(stepping, settings, level == 0),
            [*_NODE_KEY, "segment"],
        )
        walked = materialize(
            moved.withColumn("template", F.col("child")).drop("segment", "child")
        )
    return walked.selectExpr(
        "host", "shape", "if(template = '', '/', template) as template", "purity"
    )


def _smoothed_rate(
    bad: Column, labels: Column, parent: Column, settings: TreeSettings
) -> Column:
    return (bad + settings.smoothing * parent) / (labels + settings.smoothing)


def _build_branches(
    stepping: DataFrame, settings: TreeSettings, at_root: bool
) -> DataFrame:
    """For each node and next ``segment``, the ``child`` that it leads to and the child's purity.

    Paths that end at a node have the empty segment. They merge like any branch, so that they are judged apart
    from the paths that go on only if their labels differ.
    """
    sums = F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    branches = materialize(
        stepping.groupBy(*_NODE_KEY, "segment").agg(
            *sums, F.max("purity").alias("inherited")
        )
    )
    rate = (
        _smoothed_rate(F.sum("bad"), F.sum("labels"), F.max("inherited"), settings)
        if at_root
        else F.max("inherited")
    )
    parents = materialize(
        branches.groupBy(*_NODE_KEY).agg(
            rate.alias("rate"), F.max("segment").alias("last_segment")
        )
    )
    labels, rate = F.col("labels"), F.col("rate")
    differs = F.abs(F.col("bad") - labels * rate) > settings.min_z * F.sqrt(
        labels * rate * (1 - rate)
    )
    name = F.when(
        (labels >= settings.min_labels) & differs, F.col("segment")
    ).otherwise("*")
    is_leaf = F.col("last_segment") == ""
    child = F.when(is_leaf, F.col("template")).otherwise(
        F.concat("template", F.lit("/"), name)
    )
    named = lookup_join(branches, parents, _NODE_KEY).withColumn("child", child)
    purity = _smoothed_rate(F.sum("bad"), F.sum("labels"), F.max(rate), settings)
    children = materialize(
        named.groupBy(*_NODE_KEY, "child").agg(purity.alias("purity"))
    )
    purity = F.when(is_leaf, rate).otherwise(F.col("purity")).alias("purity")
    return materialize(
        lookup_join(named, children, [*_NODE_KEY, "child"]).select(
            *_NODE_KEY, "segment", "child", purity
        )
    )
