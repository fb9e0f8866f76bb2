"""Classify pages using URL rules and trust and distrust scores from the host link graph.

Trust propagates along links from allowed hosts (TrustRank). Distrust propagates in reverse from
blocked hosts (Anti-TrustRank): linking to a bad host is a negative signal, but being linked from
one is not. Both are personalised PageRank, scaled so that a fully weighted seed starts at 1. This
makes thresholds independent of the number of hosts.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from domicile.llm.frames import temp_column_names, text_or_empty
from domicile.operators.joins import lookup_join
from domicile.operators.lineage import CheckpointFn, intermediates, materialize
from domicile.operators.skew import find_hot_keys

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)
_ASCII_LOWERCASE = "abcdefghijklmnopqrstuvwxyz"


def url_host(column: str) -> Column:
    """Extract the host between the first `://` and the next `/`, `?` or `#`, ASCII-lowercased."""
    return _ascii_lower(regexp_extract(text_or_empty(column), _URL_PATTERN, 1))


def url_path(column: str) -> Column:
    """Extract the path after the host, up to the next `?` or `#`."""
    return regexp_extract(text_or_empty(column), _URL_PATTERN, 2)


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Classify each row of `pages` (`url`, `html`) as allowed or blocked.

    `rules` has `host`, `path` and `verdict`. A rule matches pages on its host or any subdomain
    whose path starts with the rule's path. The longest rule takes precedence, then the longer
    host, then "block". A host's seed scores are the fractions of its pages that rules allow and
    block; a host that appears only as a link target is treated as one page with the path `/`. A
    page with no matching rule is blocked if its host's distrust exceeds both `threshold` and its
    trust. Every score is within `tolerance` of its exact value.

    Adds `host`, `path`, `rule` (host and path of the applied rule, or null), `trust`, `distrust`
    and `verdict`. A null url, or one without `://`, gets an empty host and path and is excluded
    from the link graph. Null html has no links, and duplicate rows count as separate pages.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance positive")
    if not rules.filter(
        ~coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    ).isEmpty():
        raise ValueError(f"every rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    hot_keys = find_hot_keys(parsed, ["host"])

    with intermediates(pages.sparkSession, "url-filter") as checkpoint:
        links = checkpoint(extract_host_links(pages))
        crawled = checkpoint(parsed.groupBy("host", "path").count())
        uncrawled = links.select(col("target").alias("host")).subtract(
            crawled.select("host")
        )
        page_counts = crawled.union(uncrawled.select("host", lit("/"), lit(1)))
        host_rules = checkpoint(
            _rules_by_host(page_counts.select("host").distinct(), rules)
        )
        pages_with_rules = lookup_join(page_counts, host_rules, ["host"], hot=hot_keys)
        rule_verdict = _first_matching_rule(col("rules"))["verdict"]
        seeds = pages_with_rules.groupBy("host").agg(
            _weighted_fraction(rule_verdict == ALLOW).alias("trust"),
            _weighted_fraction(rule_verdict == BLOCK).alias("distrust"),
        )
        scores = _propagate_trust(seeds, links, damping, tolerance, checkpoint)
        hosts = materialize(scores.join(host_rules, "host", "full"), "hosts")

    (info_col,) = temp_column_names(pages, "known")
    lookup = hosts.select("host", struct("rules", "trust", "distrust").alias(info_col))
    rule = _first_matching_rule(col(info_col)["rules"])
    trust, distrust = (
        zeroifnull(col(info_col)[name]) for name in ("trust", "distrust")
    )
    link_verdict = when(distrust > greatest(trust, lit(threshold)), BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce(rule["verdict"], link_verdict)
    columns = {
        "rule": rule["name"],
        "trust": trust,
        "distrust": distrust,
        "verdict": verdict,
    }
    return (
        lookup_join(parsed, lookup, ["host"], hot=hot_keys)
        .withColumns(columns)
        .drop(info_col)
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`origin`, `target`) host pairs of cross-host anchor links."""
    targets = regexp_extract_all(text_or_empty("html"), lit(_LINKED_HOST_PATTERN))
    pairs = pages.select(url_host("url"), explode(array_distinct(targets)))
    links = pairs.toDF("origin", "target").withColumn(
        "target", _ascii_lower(col("target"))
    )
    return links.filter("origin != '' AND origin != target").distinct()


def _propagate_trust(
    seeds: DataFrame,
    links: DataFrame,
    damping: float,
    tolerance: float,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return (`host`, `trust`, `distrust`) solving score = seed + damping * incoming contributions.

    Each iteration propagates only the previous iteration's delta, split evenly over a host's
    links. The total delta therefore decays by a factor of `damping` or faster, and all remaining
    iterations add at most damping / (1 - damping) times that total. Iteration stops when this
    bound is below `tolerance` for both trust and distrust.
    """
    forward_edges = links.select(lit("trust"), "origin", "target")
    edges = forward_edges.union(links.select(lit("distrust"), "target", "origin"))
    edges = edges.toDF("kind", "host", "receiver")
    join_keys = ["kind", "host"]
    hot_keys = find_hot_keys(edges, join_keys)
    weights = edges.groupBy(*join_keys).agg((damping / count("*")).alias("part"))
    edges = checkpoint(lookup_join(edges, weights, join_keys, "inner", hot_keys))

    # Partition the edges once, salting hot keys, so that each iteration shuffles only scores.
    salt = {"slice": hot_keys.salt(["receiver"])} if hot_keys else {}
    all_salts = {name: hot_keys.every_salt() for name in salt}
    num_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = (
        edges.withColumns(salt).repartition(num_partitions, *join_keys, *salt).persist()
    )
    deltas = [
        checkpoint(seeds.unpivot("host", None, "kind", "score").filter("score > 0"))
    ]
    try:
        while _max_total_score(deltas[-1]) * damping / (1 - damping) >= tolerance:
            scores = deltas[-1].withColumns(all_salts).hint("shuffle_hash")
            contributions = edges.join(scores, [*join_keys, *salt]).groupBy(
                "kind", "receiver"
            )
            delta = contributions.agg(F.sum(col("score") * col("part")))
            deltas.append(checkpoint(delta.toDF("kind", "host", "score")))
    finally:
        edges.unpersist()
    totals = reduce(DataFrame.unionByName, deltas).groupBy("host")
    # Round to mask floating-point differences from nondeterministic summation order.
    return totals.pivot("kind", ["trust", "distrust"]).agg(F.round(F.sum("score"), 9))


def _max_total_score(scores: DataFrame) -> float:
    """Return the greater of total trust and total distrust."""
    return max(
        (total for _, total in scores.groupBy("kind").sum("score").collect()), default=0
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (`host`, `rules`), including parent-domain rules, highest precedence first."""
    domain = _ascii_lower(col("host"))
    prefix = coalesce("path", lit(""))
    name = concat(domain, prefix)
    rule = struct(
        length(name).alias("length"),
        length(domain).alias("host_length"),
        "verdict",
        prefix.alias("prefix"),
        name.alias("name"),
    )
    labels = split("host", r"\.")
    (max_depth,) = rules.agg(F.max(size(labels))).first()
    lengths = sequence(lit(1), least(size(labels), lit(max_depth or 1)))
    domains = transform(lengths, lambda n: array_join(F.slice(labels, -n, n), "."))
    candidates = hosts.select("host", explode(domains).alias("domain"))
    domain_rules = rules.select(domain.alias("domain"), rule.alias("rule"))
    matches = lookup_join(candidates, domain_rules, ["domain"], "inner").groupBy("host")
    return matches.agg(sort_array(collect_set("rule"), asc=False).alias("rules"))


def _first_matching_rule(rules: Column) -> Column:
    return get(F.filter(rules, lambda rule: col("path").startswith(rule["prefix"])), 0)


def _weighted_fraction(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0)) / F.sum("count")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_LOWERCASE.upper(), _ASCII_LOWERCASE)
