"""URL filtering by explicit rules, falling back to host reputation when no rule matches.

A host's share of bad pages has a beta prior whose mean comes from the rest of its registered
domain. The domain's prior comes from the rest of its public suffix, and the suffix's from all
pages. Prior strength is estimated from the between-group variance at each level (empirical Bayes).
A host is blocked only if the lower bound of its posterior exceeds the threshold, so one bad page
alone does not block a host, while a new host inherits the reputation of a known bad domain.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bridgelens.functions.measures import sum_counts
from bridgelens.llm.exact_copies import lowercase_ascii
from bridgelens.llm.joins import Stored, store
from bridgelens.llm.language import has_letter

ALLOW, BLOCK = "allow", "block"

# Common two-label public suffixes. For any other host, the suffix is its last label.
TWO_LABEL_SUFFIXES = (
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "github.io",
    "gov.uk",
    "org.uk",
)

# Words that are typical of gambling, pharmacy and pornography spam.
SPAM_TERMS = (
    "bets",
    "casino",
    "jackpot",
    "poker",
    "pills",
    "viagra",
    "adult",
    "porn",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LEVELS = ("suffix", "domain", "site")
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 200.0


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the path prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class ReputationConfig:
    """Settings for blocking hosts by reputation.

    A host is blocked if its posterior share of bad pages is more than `deviations` standard
    deviations above `max_bad_share`.
    """

    max_bad_share: float = 0.5
    deviations: float = 1.645
    suffixes: Sequence[str] = TWO_LABEL_SUFFIXES


def is_junk(
    html: Column, max_symbol_share: float = 0.1, spam_terms: Sequence[str] = SPAM_TERMS
) -> Column:
    """Flag pages whose visible text has no letters, too many symbols or a spam term.

    This is a heuristic for unlabelled pages. Its errors on individual pages average out in the
    host's reputation. Returns null for null HTML.
    """
    visible_text = F.regexp_replace(
        html, r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|[^<>]*+>)", ""
    )
    symbol_count = F.length(visible_text) - F.length(
        F.regexp_replace(visible_text, r"[#$%*|]++", "")
    )
    is_spam = F.lower(visible_text).rlike(
        rf"\b(?:{'|'.join(map(re.escape, spam_terms)) or '(?!)'})\b"
    )
    return (
        ~has_letter(visible_text)
        | (symbol_count > max_symbol_share * F.length(visible_text))
        | is_spam
    )


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    reputation: ReputationConfig = ReputationConfig(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, `host`, `path`, `rule`, `verdict`, `bad_share` and `bad_share_bound`.

    The longest matching rule applies, with ties broken by rule order. A URL that is null or has no
    `://` gets an empty host, which is classified like any other. Every row is counted and returned,
    including duplicates and rows with a null id.

    Args:
        is_bad: the page's label, or null if it is unlabelled. With no labels at all, only rules
            can block a URL.
    """
    if invalid_rules := [rule for rule in rules if rule.verdict not in (ALLOW, BLOCK)]:
        raise ValueError(f"rules must allow or block: {invalid_rules}")
    url = F.coalesce(F.col(url_column), F.lit(""))
    parsed = pages.select(
        F.col(id_column).alias("id"),
        lowercase_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        is_bad.cast("boolean").alias("is_bad"),
    )
    # Strip the userinfo, port and trailing dot so that host variants map to the same site.
    site = F.regexp_replace("host", r"(?s)^.*@|\.?(:\d*)?\z", "")
    parsed = store(parsed.withColumn("site", site)).rows

    rule = _match_longest_rule(rules)
    reputation_verdict = F.when(
        F.col("bound") > reputation.max_bad_share, BLOCK
    ).otherwise(ALLOW)
    scored = _compute_site_reputations(parsed, reputation).attach_to(
        parsed, ["site"], "id"
    )
    return scored.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], reputation_verdict).alias("verdict"),
        F.col("mean").alias("bad_share"),
        F.col("bound").alias("bad_share_bound"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def build_result(name: str | None, verdict: str | None) -> Column:
        values = {"name": name, "verdict": verdict}
        return F.struct(
            *(F.lit(value).cast("string").alias(key) for key, value in values.items())
        )

    def matches_rule(rule: UrlRule) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        return host_matches & F.col("path").startswith(rule.path)

    return reduce(
        lambda acc, rule: acc.when(
            matches_rule(rule), build_result(rule.host + rule.path, rule.verdict)
        ),
        sorted(rules, key=lambda rule: -len(rule.host + rule.path)),
        F.when(F.lit(False), build_result(None, None)),
    )


def _compute_site_reputations(
    parsed: DataFrame, reputation: ReputationConfig
) -> Stored:
    """Compute the posterior `mean` and lower `bound` of the share of bad pages for each `site`."""

    def get_last_labels(num_labels: int) -> Column:
        return F.substring_index("site", ".", -num_labels)

    def get_parent_domain(num_labels: int) -> Column:
        return (
            F.when(F.col("site").rlike(r"^(\[.*\]|[\d.]+)$"), F.col("site"))
            .when(
                get_last_labels(2).isin(*reputation.suffixes),
                get_last_labels(num_labels + 1),
            )
            .otherwise(get_last_labels(num_labels))
        )

    counts = F.count_if("is_bad").alias("site_bad"), F.count("is_bad").alias("site_all")
    sites = parsed.groupBy("site").agg(*counts)
    hierarchy = sites = store(
        sites.withColumns(
            {"suffix": get_parent_domain(1), "domain": get_parent_domain(2)}
        )
    ).rows
    for level in _LEVELS[:-1]:
        sums = (
            F.sum(f"site_{name}").alias(f"{level}_{name}") for name in ("bad", "all")
        )
        totals = store(
            sites.groupBy(level).agg(*sums, F.count("*").alias(f"{level}_sites"))
        )
        hierarchy = totals.attach_to(hierarchy, [level], "site")
    hierarchy = store(hierarchy.withColumn("site_sites", F.lit(1))).rows

    bad_count, labelled_count = sites.agg(
        sum_counts("site_bad"), sum_counts("site_all")
    ).first()
    mean = F.lit(0.5)
    prior_strength = _WEAKEST_PRIOR
    parent_counts = (F.lit(bad_count), F.lit(labelled_count))
    for level in _LEVELS:
        level_counts = F.col(f"{level}_bad"), F.col(f"{level}_all")
        # Exclude the group's own pages from its prior to avoid double counting.
        mean = (prior_strength * mean + parent_counts[0] - level_counts[0]) / (
            prior_strength + parent_counts[1] - level_counts[1]
        )
        prior_strength = _estimate_prior_strength(hierarchy, level, *parent_counts)
        parent_counts = level_counts

    posterior_strength = prior_strength + F.col("site_all")
    mean = (prior_strength * mean + F.col("site_bad")) / posterior_strength
    lower_bound = mean - reputation.deviations * F.sqrt(
        mean * (1 - mean) / (posterior_strength + 1)
    )
    lower_bound = F.greatest(lower_bound, F.lit(0.0)) if labelled_count else F.lit(0.0)
    return store(
        hierarchy.select("site", mean.alias("mean"), lower_bound.alias("bound"))
    )


def _estimate_prior_strength(
    hierarchy: DataFrame, level: str, parent_bad: Column, parent_total: Column
) -> float:
    """Estimate the beta prior's strength (alpha + beta) by the method of moments (Kleinman, 1973).

    The more a level's groups vary around their parents beyond binomial noise, the weaker the prior.
    """
    page_count = F.col(f"{level}_all")
    parent_share = F.try_divide(parent_bad, parent_total)
    binomial_variance = (
        parent_share * (1 - parent_share) * (1 - F.try_divide(page_count, parent_total))
    )
    weighted_sq_deviation = (
        page_count * (F.col(f"{level}_bad") / page_count - parent_share) ** 2
    )
    row_weight = 1 / F.col(f"{level}_sites")
    excess_variance, max_excess_variance = (
        hierarchy.filter(page_count > 0)
        .agg(
            F.sum(row_weight * (weighted_sq_deviation - binomial_variance)),
            F.sum(row_weight * binomial_variance * (page_count - 1)),
        )
        .first()
    )
    if not max_excess_variance:
        return _WEAKEST_PRIOR
    if excess_variance <= 0:
        return _STRONGEST_PRIOR
    return min(
        max(max_excess_variance / excess_variance - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR
    )
