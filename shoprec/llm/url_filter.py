"""Filter URLs with host and path rules, and with path templates learned from them.

Rules decide the URLs that they fit. For the rest, the paths of each host form a
tree, to their full depth. Where many values with few paths each stand in one
place, they are variables and become `*`, so that thousands of paths share a few
templates. A host with few pages also keeps the segments that are fixed in the
tree of all hosts together. URLs with a rule label the branches of each host. A
branch whose share of allowed URLs differs significantly from its parent's stands
alone; the others are merged with their siblings. A template is rejected when its
share, smoothed towards that of the same template on all hosts, is below half.

Everything is built from DataFrame expressions, joins and partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.sources.written import remove_own, sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Stands for all hosts together; no host has a slash.
ALL_HOSTS = "/"

#: Weight of the share found on all hosts, in URLs.
SMOOTHING = 10.0

#: Standard errors by which a branch must differ from its parent to stand alone.
APART = 2.0


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the path, with A-Z lower-cased; empty without one."""
    host = F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, `host/path`) that fits, as a struct of rule and verdict, or null.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        inside = F.concat(F.lit("."), host).endswith("." + rule_host) & path.startswith(slash + rest)
        fits = F.when(inside, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _fixed_segments(nodes: DataFrame) -> DataFrame:
    """(host, parent, segment) of the segments that are no variables.

    A segment is fixed when the square of its number of paths exceeds the number of
    different segments in its place. Ids lead to few paths each however many there
    are, and sections to many, so the answer doesn't depend on the size of a host.
    """
    segments = nodes.groupBy("host", "parent", "segment").agg(F.count("*").alias("paths"))
    places = segments.groupBy("host", "parent").agg(F.count("*").alias("values"))
    fixed = segments.join(places, ["host", "parent"]).where(F.col("paths") * F.col("paths") > F.col("values"))
    return fixed.select("host", "parent", "segment")


def _with_templates(paths: DataFrame, run: str) -> DataFrame:
    """Add `template` to rows of host, path, allow and block, one per host and path.

    Segments are judged by what else stands below the same template. The templates
    above them follow from the same step, so it is repeated until none changes: once
    more than variables lie below each other, whatever the depth of the paths.
    Each step is written below `run`.
    """
    spark = paths.sparkSession
    nothing = F.lit(0).cast("bigint")
    everywhere = paths.select(F.lit(ALL_HOSTS).alias("host"), "path", nothing.alias("allow"), nothing.alias("block"))
    segments = F.split(F.regexp_replace("path", "^/", ""), "/")
    paths = paths.unionByName(everywhere.distinct()).withColumn("steps", segments)
    for number in count():
        levels = F.transform(
            F.sequence(F.lit(1), F.size("steps")),
            lambda i: F.struct(
                i.alias("level"),
                F.array_join(F.slice("steps", F.lit(1), i - 1), "/").alias("parent"),
                F.get(segments, i - 1).alias("segment"),
                F.get("steps", i - 1).alias("before"),
            ),
        )
        nodes = paths.select("host", "path", "allow", "block", F.inline(levels))
        nodes = write_and_reload(nodes, sub(run, f"nodes-{number}"))
        fixed = write_and_reload(_fixed_segments(nodes), sub(run, f"fixed-{number}"))
        shared = fixed.where(F.col("host") == ALL_HOSTS).select("parent", "segment", F.lit(True).alias("shared"))
        known = nodes.join(fixed.withColumn("own", F.lit(True)), ["host", "parent", "segment"], "left")
        known = known.join(shared, ["parent", "segment"], "left")
        step = F.when(F.col("own") | F.col("shared"), F.col("segment")).otherwise("*")
        found = known.withColumn("step", step).groupBy("host", "path", "allow", "block").agg(
            F.sort_array(F.collect_list(F.struct("level", "step")))["step"].alias("steps"),
            F.bool_or(F.col("step") != F.col("before")).alias("changed"),
        )
        paths = write_and_reload(found, sub(run, f"templates-{number}"))
        remove_own(spark, sub(run, f"nodes-{number}"))
        if number:
            remove_own(spark, sub(run, f"templates-{number - 1}"))
        if paths.where("changed").isEmpty():
            break
    template = F.concat(F.lit("/"), F.array_join("steps", "/")).alias("template")
    return paths.where(F.col("host") != ALL_HOSTS).select("host", "path", "allow", "block", template)


def _share(allow: Column, block: Column, prior: Column | float, weight: float) -> Column:
    return (allow + weight * F.lit(prior)) / (allow + block + weight)


def _differs(share: Column, parent: Column, n: Column) -> Column:
    """Whether the share of a branch with `n` labels differs significantly from its parent's."""
    return (n > 0) & (F.abs(share - parent) >= APART * F.sqrt(parent * (1 - parent) / F.greatest(n, F.lit(1))))


def _down_to(template: str, first: int) -> Column:
    """The branches from the tree's root (`first` 1) or its children (2) down to a template."""
    parts = F.split(template, "/")
    return F.transform(F.sequence(F.lit(first), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))


def _branches(templates: DataFrame) -> DataFrame:
    """Every branch of every host with its labels, those that it shares with its siblings, and those on all hosts.

    `apart` says whether it stands alone, `known` whether its parent has any label.
    """
    labels = [F.sum(v).alias(v) for v in ("allow", "block")]
    nodes = templates.withColumn("branch", F.explode(_down_to("template", 1)))
    nodes = nodes.groupBy("host", "branch").agg(*labels)
    parents = nodes.select("host", F.col("branch").alias("parent"), F.struct("allow", "block").alias("family"))
    nodes = nodes.where("branch <> ''").withColumn("parent", F.regexp_replace("branch", "/[^/]*$", ""))
    nodes = nodes.join(parents, ["host", "parent"])

    n = F.col("allow") + F.col("block")
    family = _share(F.col("family.allow"), F.col("family.block"), 0.5, 1.0)
    nodes = nodes.withColumn("apart", _differs(_share(F.col("allow"), F.col("block"), 0.5, 1.0), family, n))
    alone = nodes.where("apart").groupBy("host", "parent").agg(*[F.sum(v).alias(f"alone_{v}") for v in ("allow", "block")])
    everywhere = nodes.groupBy("branch").agg(*[F.sum(v).alias(f"all_{v}") for v in ("allow", "block")])
    shared = [(F.col(f"family.{v}") - F.coalesce(f"alone_{v}", F.lit(0))).alias(f"shared_{v}") for v in ("allow", "block")]
    return (
        nodes.join(alone, ["host", "parent"], "left")
        .join(everywhere, "branch")
        .select(
            "host", "branch", "apart", "allow", "block", *shared, "all_allow", "all_block",
            (F.col("family.allow") + F.col("family.block") > 0).alias("known"),
        )
    )


def _template_verdicts(paths: DataFrame, run: str) -> DataFrame:
    """One row per host and template with the verdict for URLs without a rule."""
    labels = [F.sum(v).alias(v) for v in ("allow", "block")]
    templates = write_and_reload(paths.groupBy("host", "template").agg(*labels), sub(run, "labels"))
    branches = _branches(templates)
    values = [c for c in branches.columns if c not in ("host", "branch")]
    paths = (
        templates.select("host", "template", F.posexplode(_down_to("template", 2)).alias("level", "branch"))
        .join(branches, ["host", "branch"])
        .groupBy("host", "template")
        .agg(F.sort_array(F.collect_list(F.struct("level", *values))).alias("path"))
    )

    def down(found: Column, x: Column) -> Column:
        """From a branch's parent to the branch: the labels that count for it, and its share on all hosts."""

        def labels(v: str) -> Column:
            return F.when(x["apart"], x[v]).when(x["known"], x[f"shared_{v}"]).otherwise(found[v])

        parent = found["everywhere"]
        own = _share(x["all_allow"], x["all_block"], parent, 1.0)
        everywhere = F.when(_differs(own, parent, x["all_allow"] + x["all_block"]), own).otherwise(parent)
        return F.struct(labels("allow").alias("allow"), labels("block").alias("block"), everywhere.alias("everywhere"))

    # Without any label a template counts as allowed.
    start = F.struct(
        F.lit(0).cast("bigint").alias("allow"), F.lit(0).cast("bigint").alias("block"), F.lit(1.0).alias("everywhere")
    )
    found = paths.withColumn("found", F.aggregate("path", start, down))
    share = _share(F.col("found.allow"), F.col("found.block"), F.col("found.everywhere"), SMOOTHING)
    return found.select("host", "template", F.when(share < 0.5, "block").otherwise("allow").alias("learned"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Decide for every page whether its URL is allowed.

    `pages` has page_id and url; other columns are ignored. `rules` are pairs of
    a verdict, `allow` or `block`, and a host with the start of a path, such as
    `example.org/news/`; they are few and travel with the plan. Returns page_id,
    host, path, rule (the longest that fits, or null), template and verdict (the
    rule's, else the template's). A null URL or one without `://` has an empty
    host and path and is judged like any other.
    """
    run = new_run_dir(pages.sparkSession, "url_filter")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules))
    labels = [F.count_if(F.col("fitting.verdict") == v).alias(v) for v in ("allow", "block")]
    paths = _with_templates(urls.groupBy("host", "path").agg(*labels), run)
    learned = paths.join(_template_verdicts(paths, run), ["host", "template"]).select("host", "path", "template", "learned")
    return urls.join(learned, ["host", "path"]).select(
        "page_id",
        "host",
        "path",
        F.col("fitting.rule").alias("rule"),
        "template",
        F.coalesce("fitting.verdict", "learned").alias("verdict"),
    )
