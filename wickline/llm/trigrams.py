"""Build an inverted trigram index and compile regular expressions into queries against it.

Based on Russ Cox, "Regular Expression Matching with a Trigram Index" (2012). The index is ASCII
case-insensitive. Queries may return false positives but never false negatives.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from re import _parser as syntax

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    inline,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from wickline.llm.expressions import collection_literal, text_or_empty

# Above these limits, a character class is treated as a wildcard and query expansion stops.
MAX_CLASS = 8
MAX_ALTERNATIVES = 16

# Disjunctive normal form: a text can match only if it contains all trigrams of at least one clause.
Query = frozenset[frozenset[str]]
MATCH_ALL: Query = frozenset({frozenset()})


def _or_queries(queries: Iterable[Query]) -> Query:
    clauses = frozenset().union(*queries)
    return frozenset(
        clause for clause in clauses if not any(other < clause for other in clauses)
    )


def _and_queries(first: Query, second: Query) -> Query:
    combined = _or_queries([frozenset(a | b for a in first for b in second)])
    return (
        combined if len(combined) <= MAX_ALTERNATIVES or first == MATCH_ALL else first
    )


def _query_from_strings(strings: set[str]) -> Query:
    clauses = (frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return _or_queries([frozenset(clauses)])


def _expand_character_class(members: list[tuple]) -> set[str] | None:
    """Return the lowercased characters of a small ASCII class, or None for any other class."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        value if opcode is syntax.RANGE else (value, value) for opcode, value in members
    ]
    if any(last > 127 for _, last in ranges):
        return None
    chars = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return chars if len(chars) <= MAX_CLASS else None


def _analyse_item(opcode, value) -> tuple[set[str] | None, Query]:
    """Return a regex node's exact match set (None if too large or unknown) and trigram query."""
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode in (syntax.LITERAL, syntax.IN):
        return (
            _expand_character_class(
                value if opcode is syntax.IN else [(opcode, value)]
            ),
            MATCH_ALL,
        )
    if opcode is syntax.SUBPATTERN:
        return _analyse(value[-1])
    if opcode is syntax.BRANCH:
        strings, queries = zip(*map(_analyse, value[1]))
        return None if None in strings else set().union(*strings), _or_queries(queries)
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, subpattern = value
        if min_repeats:
            return None, _analyse(list(subpattern) * min(min_repeats, 3))[1]
        strings, _ = _analyse(subpattern)
        return strings | {""} if strings and max_repeats == 1 else None, MATCH_ALL
    return None, MATCH_ALL


def _analyse(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact match set and trigram query for a sequence of regex nodes.

    Each run of nodes with a small match set contributes its own trigrams.
    """
    run_strings, query, is_exact = {""}, MATCH_ALL, True
    for item in items:
        strings, item_query = _analyse_item(*item)
        if strings and len(run_strings) * len(strings) <= MAX_ALTERNATIVES:
            run_strings = {
                prefix + suffix for prefix in run_strings for suffix in strings
            }
        else:
            query = _and_queries(
                _and_queries(query, _query_from_strings(run_strings)), item_query
            )
            run_strings, is_exact = strings or {""}, False
    return run_strings if is_exact else None, _and_queries(
        query, _query_from_strings(run_strings)
    )


def build_trigram_query(pattern: str) -> Query:
    """Return the query any matching text must satisfy, or ``MATCH_ALL`` if no trigram is required."""
    return _analyse(syntax.parse(pattern, re.ASCII))[1]


def build_trigram_pattern(trigrams: Collection[str]) -> str:
    """Build a case-insensitive regex matching any of the trigrams, factored by common prefix."""

    def factor_prefixes(strings: Collection[str]) -> str:
        suffixes = defaultdict(list)
        for string in sorted(filter(None, strings)):
            suffixes[string[0]].append(string[1:])
        branches = [
            rf"\x{ord(first):02x}{factor_prefixes(rest)}"
            for first, rest in suffixes.items()
        ]
        return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)

    return f"(?i:{factor_prefixes(trigrams)})" if trigrams else "(?!)"


def build_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Index the given trigrams, with one (``trigram``, ``doc_id``) row per text containing each."""
    matches = regexp_extract_all(
        text_or_empty(), lit(f"(?=({build_trigram_pattern(trigrams)}))"), 1
    )
    lowercased = array_distinct(transform(array_distinct(matches), lower))
    return docs.select(explode(lowercased).alias("trigram"), "doc_id")


def candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``doc_id`` that satisfies any query, with the ``names`` of the matching queries.

    A clause's posting lists are intersected by counting matches per document. This avoids grouping
    by trigram, so a trigram that appears in every text does not become a hot key.
    """
    clauses = [(name, clause) for name, query in queries.items() for clause in query]
    clauses_by_trigram = defaultdict(list)
    for clause_id, (name, clause) in enumerate(clauses):
        for trigram in clause:
            clauses_by_trigram[trigram].append(
                {"name": name, "alternative": clause_id, "needed": len(clause)}
            )
    lookup = collection_literal(
        clauses_by_trigram,
        "map<string,array<struct<name:string,alternative:int,needed:int>>>",
    )
    return (
        index.select("doc_id", inline(lookup[col("trigram")]))
        .groupBy("doc_id", "name", "alternative", "needed")
        .count()
        .filter("count >= needed")
        .groupBy("doc_id")
        .agg(collect_set("name").alias("names"))
    )


def select_rarest_trigrams(index: DataFrame, queries: Iterable[Query]) -> set[str]:
    """Return the trigram with the fewest postings from each satisfiable clause."""
    posting_counts = dict(index.groupBy("trigram").count().collect())
    satisfiable = (
        clause
        for query in queries
        for clause in query
        if clause <= posting_counts.keys()
    )
    return {min(sorted(clause), key=posting_counts.get) for clause in satisfiable}
