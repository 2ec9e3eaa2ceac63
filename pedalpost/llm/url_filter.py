"""Classify URLs with allow/block rules, falling back to a weighted term vocabulary."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalpost.llm.batches import apply_arrow_udf
from pedalpost.llm.corpus import select_and_cast


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, matching ``path`` by prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class UrlVocabulary(NamedTuple):
    """Lowercase blocklist terms.

    Any strict match blocks a URL. Soft matches must meet both the count and weight thresholds.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.5


# Adult, gambling, pharma spam and piracy terms. Soft terms have weight 1 if they are strong
# signals and 0.5 if they are common words.
SPAM_VOCABULARY = UrlVocabulary(
    strict="camgirl camgirls hentai keygen porn porno pornography warez xxx".split(),
    soft={
        **dict.fromkeys("adult erotic escort escorts nude nudes sex".split(), 1.0),
        **dict.fromkeys(
            "bet bets betting casino gambling jackpot poker slots".split(), 1.0
        ),
        **dict.fromkeys(
            "cialis payday pills replica steroids torrent viagra".split(), 1.0
        ),
        **dict.fromkeys(
            "bonus buy cash cheap dating free hot loans pharmacy win".split(), 0.5
        ),
    },
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    vocabulary: UrlVocabulary = SPAM_VOCABULARY,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, strict_terms, soft_terms, soft_weight``.

    The longest matching rule takes precedence, with ties broken by longer host, then block over
    allow. If no rule matches, the vocabulary is used. Terms are matched anywhere in the
    percent-decoded URL, count once each, and must not be adjacent to a letter: ``sex`` does not
    match ``essex``.

    Rows are classified independently, without a shuffle, so duplicates and null IDs are
    preserved. A URL without ``://`` has an empty host and path. A null URL is allowed.
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )
    parsed = select_and_cast(pages, page_id="bigint", url="string").select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        _find_url_terms(url, vocabulary).alias("found"),
    )
    is_spam = (F.size("found.strict_terms") > 0) | (
        (F.size("found.soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("found.soft_weight") >= vocabulary.min_soft_weight)
    )
    vocabulary_verdict = F.when(is_spam, "block").otherwise("allow")
    return parsed.withColumn("fit", _match_longest_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", vocabulary_verdict).alias("verdict"),
        "found.*",
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    def precedence(rule: Rule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: Rule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        result = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def _find_url_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Find all terms in one Aho-Corasick pass over each URL."""
    strict_terms = frozenset(vocabulary.strict)
    soft_weights = dict(vocabulary.soft)
    automaton = ahocorasick.Automaton()
    for term in strict_terms | soft_weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()

    def match_whole_terms(raw_url: str) -> set[str]:
        padded = f" {unquote(raw_url).lower()} "
        return {
            term
            for end, term in (automaton.iter(padded) if len(automaton) else ())
            if not padded[end - len(term)].isalpha() and not padded[end + 1].isalpha()
        }

    def match_batch(urls: pa.Array) -> pa.Array:
        matches = [match_whole_terms(raw_url) for raw_url in urls.to_pylist()]
        soft_matches = [sorted(terms - strict_terms) for terms in matches]
        fields = [
            pa.array(
                [sorted(terms & strict_terms) for terms in matches],
                pa.list_(pa.string()),
            ),
            pa.array(soft_matches, pa.list_(pa.string())),
            pa.array(
                [sum(map(soft_weights.get, terms)) for terms in soft_matches],
                pa.float64(),
            ),
        ]
        return pa.StructArray.from_arrays(
            fields, ["strict_terms", "soft_terms", "soft_weight"]
        )

    schema = "struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>"
    return apply_arrow_udf(match_batch, schema, url)
