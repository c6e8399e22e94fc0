"""Match URLs against allow and block lists of any size, using hashed host suffixes and path prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    translate,
    unhex,
)

from tapewright.llm.frames import size_aware_join, null_to_empty, get_unique_column_name
from tapewright.operators.joins import lookup

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add each page's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. The longest rule takes precedence; ties go to block rules, then to the longer
    host. If no rule matches, ``rule`` is null and the verdict is ``default``.

    Each distinct address is expanded into candidate host suffix and path prefix pairs. These are equi-joined to the
    rules on a SHA-256 prefix, which is small enough to broadcast even when the full rule text is not. Only the
    matching candidates are then compared on the full digest.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as empty, and rules
    without a host or verdict are ignored. All pages are preserved, including duplicates. Existing columns with the
    four output names are replaced.
    """
    address_col = get_unique_column_name(pages, "address")
    parsed = pages.withColumn(address_col, _parse_url(null_to_empty(url_col)))
    hashed_rules = _hash_rules(rules, prefix_bytes)
    candidates = _expand_url_candidates(
        parsed.select(col(address_col).alias("address")).distinct(),
        hashed_rules,
        prefix_bytes,
    )
    prefix_hits = size_aware_join(
        candidates,
        hashed_rules.select("hash_prefix").distinct(),
        "hash_prefix",
        "left_semi",
    )
    matches = lookup(
        prefix_hits,
        hashed_rules.select("digest", "precedence").distinct(),
        "digest",
        "inner",
    )

    best_rule_col = get_unique_column_name(pages, "winner")
    best_rules = matches.groupBy(col("address").alias(address_col)).agg(
        F.max("precedence").alias(best_rule_col)
    )
    output_columns = {
        "host": col(address_col).host,
        "path": col(address_col).path,
        "rule": col(best_rule_col).rule,
        "verdict": coalesce(col(best_rule_col).verdict, lit(default)),
    }
    return (
        lookup(parsed, best_rules, address_col)
        .withColumns(output_columns)
        .drop(address_col, best_rule_col)
    )


def _parse_url(url: Column) -> Column:
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return struct(_lower_ascii(host).alias("host"), path.alias("path"))


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _hash_url(host: Column, path: Column) -> Column:
    return unhex(sha2(concat_ws("?", host, path), 256))


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    return df.withColumn(
        "hash_prefix",
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, -10).cast("long"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii("host")
    path = null_to_empty("path")
    verdict = col("verdict")
    precedence = struct(
        (length(host) + length(path)).alias("length"),
        (verdict == BLOCK).alias("blocks"),
        length(host).alias("host_length"),
        concat(host, path).alias("rule"),
        verdict,
    )
    hashed_rules = rules.filter((host != "") & verdict.isNotNull()).select(
        _hash_url(host, path).alias("digest"),
        F.size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
        precedence.alias("precedence"),
    )
    return _with_hash_prefix(hashed_rules, prefix_bytes)


def _expand_url_candidates(
    addresses: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Explode each address into one row per host suffix and path prefix, using only lengths that occur in the rules."""
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    label_counts, path_lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    host = col("address.host")
    path = col("address.path")

    def explode_sizes(max_size: Column, sizes: list[int]) -> Column:
        return explode(
            F.filter(
                lit(sorted(sizes)).cast("array<int>"), lambda size: size <= max_size
            )
        )

    suffixes = addresses.withColumn(
        "labels", explode_sizes(F.size(split(host, r"\.")), label_counts)
    )
    candidates = suffixes.withColumn(
        "path_length", explode_sizes(length(path), path_lengths)
    )
    suffix = call_function("substring_index", host, lit("."), -col("labels"))
    digests = candidates.select(
        "address", _hash_url(suffix, left(path, "path_length")).alias("digest")
    )
    return _with_hash_prefix(digests, prefix_bytes)
