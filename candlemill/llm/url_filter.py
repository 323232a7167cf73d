"""Apply URL allow and block rules using a sort-merge range join in pure Spark SQL.

With its labels reversed, a host is a prefix of all its subdomains (`org.example.` of `org.example.www.`), and keys
sharing a prefix form a contiguous interval in sort order. These intervals are either nested or disjoint. A sweep over
the sorted URLs and interval endpoints pushes each rule at its start and pops it at its end, so the stack at a URL
holds exactly the rules that cover it. The first sweep matches hosts, and the second matches paths under each host.

Neither side is broadcast or partitioned by host, so the join handles as many rules as URLs, as well as heavy host skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    last,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    reverse,
    sequence,
    spark_partition_id,
    split,
    struct,
    translate,
    when,
)

from candlemill.llm.rows import nest_row, unnest_row
from candlemill.session import get_shuffle_partitions
from candlemill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PUSH, _LOOK, _POP = 1, 0, -1
# This byte never occurs in UTF-8, so appending it to a prefix gives an upper bound for all keys with that prefix.
_UPPER_BOUND_BYTE = b"\xff"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to rows with a `url`. `rules` has `host`, `path` and `verdict`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased. The path runs from there to `?` or
    `#`. Both are empty if the URL is null or lacks `://`. A rule matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest rule takes precedence, with ties broken by the longer host, then by `block`.
    If no rule matches, `rule` is null and the verdict is `default`. A rule without a path matches every path. Rules
    without a host, or with a verdict other than `allow` or `block`, are ignored.
    """
    url = make_valid_utf8(coalesce("url", lit("")))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    rows = nest_row(pages, _ascii_lower(host).alias("host"), path.alias("path"))
    matches = materialize(
        _find_best_matching_rules(
            rows.select("host", "path").distinct(), _canonicalize_rules(rules)
        )
    )
    # Force a sort-merge join: the matches compress so well that Spark would underestimate and broadcast them.
    joined = rows.join(matches.hint("merge"), ["host", "path"], "left")
    return unnest_row(
        joined,
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER, _UPPER.lower())


def _host_key(host: Column | str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: Column | str) -> Column:
    return concat(host_key, lit("/"), "path")


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, then normalize and deduplicate to one rule per host and path."""
    valid = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    normalized = valid.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    return materialize(
        normalized.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    )


def _find_best_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    sort_key = _path_key(_host_key("host")).alias("key")
    rule_hosts = (
        rules.select(_host_key("host").alias("key"))
        .distinct()
        .withColumn("entry", col("key"))
    )
    host_matches = _match_prefixes(urls.select(sort_key, "host", "path"), rule_hosts)

    name = concat("host", "path")
    entry = struct(
        length(name).alias("size"),
        length("host").alias("host_size"),
        name.alias("rule"),
        "verdict",
    )
    exploded_hosts = host_matches.select(
        "host", "path", explode("stack").alias("ruled_host")
    )
    points = exploded_hosts.select(_path_key("ruled_host").alias("key"), "host", "path")
    path_matches = _match_prefixes(points, rules.select(sort_key, entry.alias("entry")))

    best_matches = path_matches.groupBy("host", "path").agg(
        F.max(element_at("stack", -1)).alias("best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")


def _match_prefixes(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the `points` whose `key` matches any of `prefixes`, with a `stack` of entries, shortest prefix first."""
    endpoints, points = _range_partition(points, prefixes)
    window = (
        Window.partitionBy("slice")
        .orderBy("key", desc("move"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    depth = F.sum("move").over(window)
    max_depth = (
        endpoints.select(depth.alias("depth")).agg(F.max("depth")).first()[0] or 1
    )
    # Each stack level holds the entry most recently pushed at that depth.
    levels = [
        last(
            when((col("move") == _PUSH) & (col("depth") == level), col("entry")), True
        ).over(window)
        for level in range(1, max_depth + 1)
    ]
    events = endpoints.unionByName(points).repartitionById(
        get_shuffle_partitions(points.sparkSession), "slice"
    )
    stacks = events.withColumn("depth", depth.cast("int")).withColumn(
        "stack", F.slice(array(*levels), 1, "depth")
    )
    return stacks.filter((col("move") == _LOOK) & (col("depth") > 0))


def _range_partition(
    points: DataFrame, prefixes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Range-partition interval endpoints and lookup points so that each partition can be swept independently."""
    key = col("key").cast("binary")
    pushes = prefixes.withColumns({"prefix": key, "key": key, "move": lit(_PUSH)})
    pops = pushes.withColumns(
        {"key": concat("key", lit(_UPPER_BOUND_BYTE)), "move": lit(_POP)}
    )
    lookups = points.withColumns({"key": key, "move": lit(_LOOK)})
    events = pushes.union(pops).unionByName(lookups, allowMissingColumns=True)
    # Range boundaries vary between evaluations, so materialize the partition IDs.
    partitioned = events.repartitionByRange("key", desc("move"), "host")
    events = materialize(partitioned.withColumn("slice", spark_partition_id()))

    endpoints = events.filter(col("move") != _LOOK)
    spans = endpoints.groupBy("prefix", "entry").agg(
        F.min("slice").alias("opens"), F.max("slice").alias("closes")
    )
    replicated_pushes = spans.filter("opens < closes").select(
        col("prefix").alias("key"),
        "entry",
        lit(_PUSH).alias("move"),
        explode(sequence(col("opens") + 1, "closes")).alias("slice"),
    )
    return endpoints.unionByName(
        replicated_pushes, allowMissingColumns=True
    ), events.filter(col("move") == _LOOK)
