"""Allow or block URLs using a trie over reversed host labels and path segments.

A rule such as `example.net/en/` matches that host and all its subdomains when the rule's path is a
prefix of the URL's. A lookup traverses the trie by label (`net`, `example`, ...) and follows the
path segments from each host node visited, so its cost does not depend on the number of rules.
"""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    lit,
    regexp_extract,
    translate,
)

from cargolens.errors import ConfigurationError
from cargolens.llm.batches import apply_kernel, sanitize_text
from cargolens.llm.columns import column, pack_row, unpack_row
from cargolens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_CHARS = 2**22

_URL_PARTS = "://([^/?#]*)([^?#]*)"
_TO_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Each node maps labels or segments to child nodes. Neither can contain a slash, so these keys can
# be reserved for a host's path subtree and for the rules that end in a directory.
_PATHS, _RULES = "/paths", "/rules"

# The fields of a match are in order of precedence, and "block" sorts after "allow".
RuleMatch = tuple[int, int, str, str]
_MATCH_SQL = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_ARROW = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


def apply_url_rules(
    pages_df: DataFrame,
    rules: Iterable[tuple[str, str]],
    url_column: str = "url",
    default: str = ALLOW,
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`, without a shuffle.

    `rules` are pairs such as `("block", "example.com/de/")`. The longest matching rule applies;
    ties go to the longer host, then to block over allow. If no rule matches, `rule` is null and
    the verdict is `default`.

    The host follows the first `://`, with ASCII letters lowercased. A null URL or one without `://`
    has an empty host and path and matches no rule. Long URLs are not truncated. All rows are kept,
    including duplicates, and empty input stays empty. Output columns replace any of the same name.

    Each broadcast trie is limited to roughly `max_trie_chars` characters of rules. Larger rule
    lists are applied in multiple passes, with the same result.
    """
    url = sanitize_text(column(url_column))
    host = regexp_extract(url, _URL_PARTS, 1)
    result_df = pack_row(
        pages_df,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=regexp_extract(url, _URL_PARTS, 2),
        best=lit(None).cast(_MATCH_SQL),
    )
    for pass_index, trie in enumerate(_build_tries(rules, max_trie_chars)):
        result_df = materialize(result_df) if pass_index else result_df
        trie_match = _lookup_best_match(
            pages_df.sparkSession, trie, concat("host", "path")
        )
        result_df = result_df.withColumn("best", greatest("best", trie_match))
    verdict = coalesce("best.verdict", lit(default))
    result_df = result_df.withColumns({"rule": col("best.rule"), "verdict": verdict})
    return unpack_row(result_df, "host", "path", "rule", "verdict")


def _build_tries(rules: Iterable[tuple[str, str]], max_chars: int) -> Iterator[dict]:
    trie, char_count = {}, 0
    for verdict, rule in rules:
        _insert_rule(trie, verdict, rule)
        char_count += len(rule)
        if char_count >= max_chars:
            yield trie
            trie, char_count = {}, 0
    if trie:
        yield trie


def _insert_rule(trie: dict, verdict: str, rule: str) -> None:
    labels, segments = _split_address(rule)
    if verdict not in (ALLOW, BLOCK) or labels == [""]:
        raise ConfigurationError(f"not a URL rule: {verdict} {rule}")
    node = trie
    for key in [
        *(label.translate(_TO_LOWER_CASE) for label in labels),
        _PATHS,
        *segments[:-1],
    ]:
        node = node.setdefault(key, {})
    rules_by_length = node.setdefault(_RULES, {})
    match = (len(rule), len(".".join(labels)), verdict, rule)
    rules_by_prefix = rules_by_length.setdefault(len(segments[-1]), {})
    rules_by_prefix[segments[-1]] = max(match, rules_by_prefix.get(segments[-1], match))


def _split_address(address: str) -> tuple[list[str], list[str]]:
    """Split an address into host labels (right to left) and path segments (left to right)."""
    host, *segments = address.split("/")
    return host.split(".")[::-1], ["", *segments]


def _find_matching_rules(trie: dict, address: str) -> Iterator[RuleMatch]:
    labels, segments = _split_address(address)
    host_node = trie
    for label in labels:
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            for length, rules_by_prefix in path_node.get(_RULES, {}).items():
                if match := rules_by_prefix.get(segment[:length]):
                    yield match
            path_node = path_node.get(segment)


def _lookup_best_match(spark: SparkSession, trie: dict, address: Column) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def find_best_matches(addresses: pa.Array) -> pa.Array:
        matches = [
            max(_find_matching_rules(broadcast_trie.value, text), default=None)
            for text in addresses.to_pylist()
        ]
        return pa.array(matches, _MATCH_ARROW)

    return apply_kernel(find_best_matches, address, _MATCH_SQL)
