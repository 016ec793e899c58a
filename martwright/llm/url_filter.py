"""URL allowlists and blocklists, matched by equi-joins on hashes. No Python runs on executors.

A rule is a host and a path, such as `example.org` and `/en/`. Each URL is expanded into candidate
lookup keys, each a suffix of its host followed by a prefix of its path. Keys are joined to rules
on the first four bytes of their SHA-256, and matches are verified against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    zeroifnull,
)

from martwright.functions.columns import literal
from martwright.llm.lookups import Lookup
from martwright.llm.text import lower_ascii

ALLOW, BLOCK = "allow", "block"
HASH_PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return page_id, host, path, matched rule and verdict for each row of `pages` (page_id, url).

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lower-cased, and the
    path from there to the next `?` or `#`. Both are empty if the URL is null or has no `://`.

    A row of `rules` (host, path, verdict) matches its host and all subdomains if its path is a
    prefix of the URL's. The longest match wins; ties go to the longer host, then to `block`.
    If no rule matches, `rule` is null and the verdict is `default`. A null rule path matches every
    path. Rules with no host or an unrecognised verdict are ignored. Duplicate pages and null
    page_ids are preserved, rules are deduplicated, and other columns are ignored.
    """
    hashed_rules = _hash_rules(rules)
    rule_shapes = hashed_rules.select("labels", "path_length").distinct().collect()
    rules_per_prefix = collect_set(struct("digest", "precedence")).alias("listed")
    rule_lookup = Lookup.of(hashed_rules.groupBy("hash_prefix").agg(rules_per_prefix))
    url = coalesce("url", lit(""))
    parsed = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    exploded = (
        parsed.select(
            "*",
            posexplode_outer(_url_lookup_keys(rule_shapes)).alias(
                "number", "expression"
            ),
        )
        .withColumn("digest", _digest(col("expression")))
        .withColumn("hash_prefix", substring("digest", 1, HASH_PREFIX_BYTES))
    )
    candidates = rule_lookup.attach_to(exploded, "hash_prefix", struct(*parsed.columns))
    matched_rules = F.filter("listed", lambda rule: rule["digest"] == col("digest"))
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(array_max(matched_rules["precedence"])).alias("winner"),
        count_if(zeroifnull("number") == 0).alias("copies"),
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    with_duplicates = best_matches.withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
    return with_duplicates.select(*parsed.columns, "winner.rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host, path = col("host"), col("path")
    rule = concat(host, path)
    digest = _digest(_lookup_key(host, path))
    return (
        rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK))
        .withColumns({"host": lower_ascii(host), "path": coalesce(path, lit(""))})
        .select(
            substring(digest, 1, HASH_PREFIX_BYTES).alias("hash_prefix"),
            digest.alias("digest"),
            size(_host_labels(host)).alias("labels"),
            length(path).alias("path_length"),
            struct(
                length(rule).alias("length"),
                length(host).alias("host_length"),
                "verdict",
                rule.alias("rule"),
            ).alias("precedence"),
        )
    )


def _url_lookup_keys(rule_shapes: list) -> Column:
    """Build a URL's lookup keys, one per applicable rule shape (host label count, path length).

    Even a large rule list has few distinct shapes, since both values are bounded by rule length.
    """
    labels = _host_labels(col("host"))
    path = col("path")

    def is_applicable(shape: Column) -> Column:
        return (shape[0] <= size(labels)) & (shape[1] <= length(path))

    def build_key(shape: Column) -> Column:
        suffix = array_join(F.slice(labels, -shape[0], shape[0]), ".")
        return _lookup_key(suffix, left(path, shape[1]))

    return transform(
        F.filter(literal(sorted(rule_shapes), "array<array<int>>"), is_applicable),
        build_key,
    )


def _host_labels(host: Column) -> Column:
    return split(host, r"\.")


def _lookup_key(host: Column, path: Column) -> Column:
    """Concatenate host and path with a `#` delimiter, which neither can contain."""
    return concat(host, lit("#"), path)


def _digest(key: Column) -> Column:
    return unhex(sha2(key, 256))
