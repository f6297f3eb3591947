"""URL allowlists and blocklists, stored in a trie of reversed host labels and path segments."""

import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from forecourt.llm.batches import with_computed_columns
from forecourt.llm.corpus import stored, sanitize_text

ALLOW, BLOCK = "allow", "block"

# Approximate total rule length per trie. A trie this size takes about 100 MB in a Python worker.
TRIE_CHARACTERS = 4_000_000

# A node maps host labels or path segments to child nodes. Neither can contain a slash, so it is a
# safe sentinel key linking a host to its paths, and a path to its rules keyed by trailing prefix.
_PATH_ENDINGS_KEY = "/"

Rule = tuple[str, str]


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Build a trie from rules, each a pattern such as ``example.org/en/`` and its verdict."""
    root: dict = {}
    for rule, verdict in rules:
        host, slash, path = rule.partition("/")
        *segments, trailing_prefix = (slash + path).split("/")
        node = root
        for key in [
            *(reversed(host.split(".")) if host else []),
            _PATH_ENDINGS_KEY,
            *segments,
            _PATH_ENDINGS_KEY,
        ]:
            node = node.setdefault(key, {})
        if verdict == BLOCK or trailing_prefix not in node:
            node[trailing_prefix] = (rule, verdict)
    return root


def _match_path_rules(node: dict | None, segments: list[str]) -> Iterator[Rule]:
    for segment in segments:
        if node is None:
            return
        rules_by_prefix = node.get(_PATH_ENDINGS_KEY, {})
        if len(rules_by_prefix) <= len(segment):
            yield from (
                rule
                for prefix, rule in rules_by_prefix.items()
                if segment.startswith(prefix)
            )
        else:
            yield from filter(
                None,
                (rules_by_prefix.get(segment[:n]) for n in range(len(segment) + 1)),
            )
        node = node.get(segment)


def find_matching_rules(trie: dict, host: str, path: str) -> Iterator[Rule]:
    """Yield the rules for ``host`` or its parent domains whose path is a prefix of ``path``."""
    node = trie
    labels = host.split(".")
    segments = path.split("/")
    while node is not None:
        yield from _match_path_rules(node.get(_PATH_ENDINGS_KEY), segments)
        node = node.get(labels.pop()) if labels else None


def _precedence(candidate: Rule) -> tuple:
    rule, verdict = candidate
    return (
        (-1,)
        if rule is None
        else (len(rule), len(rule.partition("/")[0]), verdict == BLOCK)
    )


def _apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Update ``rule`` and ``verdict`` where a match in ``rules`` has higher precedence."""
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    def classify_batch(*columns: pa.Array) -> Iterable:
        best_matches = [
            max(
                [
                    tuple(current_match),
                    *find_matching_rules(broadcast_trie.value, host, path),
                ],
                key=_precedence,
            )
            for path, host, *current_match in zip(
                *(c.to_pylist() for c in columns), strict=True
            )
        ]
        return map(list, zip(*best_matches, strict=True))

    inputs = [col(name) for name in ("path", "host", "rule", "verdict")]
    return with_computed_columns(
        pages, inputs, classify_batch, "rule string, verdict string"
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    trie_characters: int = TRIE_CHARACTERS,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and a ``verdict`` of allow or block. A rule matches its host
    and all subdomains if its path is a prefix of the URL's; an empty host or path is a wildcard.
    Precedence goes to the longest rule, then the longest host, then block. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rules with a null or any other verdict are
    ignored.

    The trie is broadcast, so pages are not shuffled and every row is returned. Rule sets larger
    than ``trie_characters`` are hash-partitioned into several tries, applied in one pass each.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"not a verdict: {default!r}")
    separator = when(col("path").rlike("^[^/]"), "/").otherwise("")
    rules = (
        rules.select(
            concat(_ascii_lower(col("host")), separator, "path").alias("rule"),
            "verdict",
        )
        .filter(isnotnull("rule") & col("verdict").isin(ALLOW, BLOCK))
        .distinct()
    )
    n_shards = (rules.agg(F.sum(length("rule"))).first()[0] or 0) // trie_characters + 1

    host, path = (
        regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    default_columns = {"rule": lit(None).cast("string"), "verdict": lit(default)}
    classified = pages.withColumns(
        {"host": _ascii_lower(host), "path": path} | default_columns
    )
    for shard_index in range(n_shards):
        shard_rules = rules.filter(
            pmod(xxhash64("rule"), lit(n_shards)) == shard_index
        ).collect()
        classified = _apply_rules(
            stored(classified, "judged-urls") if shard_index else classified,
            shard_rules,
        )
    return classified
