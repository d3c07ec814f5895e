"""A small labelled dataset of synthetic URLs, for users who have no labels of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicehouse.sources.schemas import INT, STRING, schema, create_small_df

# Hostname keywords for gambling, adult content, advertising, tracking and fraud sites.
BLOCKED_WORDS = """
    casino poker bets betting slots jackpot roulette blackjack gamble lottery bookmaker
    adult porn xxx escort nude erotic camgirls fetish hentai
    ads adserver adclick track tracker banners popunder affiliate
    warez keygen cracked viagra payday phishing malware replica
""".split()
# Hostname keywords for benign sites, including hard negatives that resemble the blocked words.
ALLOWED_WORDS = """
    news journal gazette magazine review weather science research library archive museum history
    university college school course tutorial docs manual wiki forum answers developer software
    health clinic recipes kitchen garden travel maps railway music cinema theatre gallery books
    poetry sports football cycling council government court charity market finance careers family
    alphabet diabetes roads threads downloads casting pocket pilots consult contract banking
    salads nomads beads sherbets soundtrack racetrack popcorn firecracker replication holiday
""".split()
# Neutral URL components, combined with both blocked and allowed words.
SUBDOMAIN_PREFIXES = ("", "www.", "m.", "blog.", "cdn.")
HOST_TEMPLATES = ("{}", "my{}", "{}-online", "best-{}", "{}24", "{}-hub", "top-{}")
BASE_DOMAINS = ("example.com", "example.net", "example.org")
PATHS = (
    "/",
    "/en/index.html",
    "/de/17",
    "/fr/page/2",
    "/es/2021/09/",
    "/about",
    "",
    "/p/4803",
)
SITES_PER_WORD = 12


def generate_seed_urls(spark: SparkSession) -> DataFrame:
    """Generate `url` and `blocked` (0 or 1) rows, using each word in several hosts and one path."""
    labelled_words = [(word, 1) for word in BLOCKED_WORDS] + [
        (word, 0) for word in ALLOWED_WORDS
    ]
    rows = []
    for word, blocked in labelled_words:
        for row_index in range(len(rows), len(rows) + SITES_PER_WORD):
            prefix, host_template, domain, path = (
                parts[row_index % len(parts)]
                for parts in (SUBDOMAIN_PREFIXES, HOST_TEMPLATES, BASE_DOMAINS, PATHS)
            )
            rows.append(
                (
                    f"https://{prefix}{host_template.format(word)}.{domain}{path}",
                    blocked,
                )
            )
        rows.append((f"https://{prefix}{domain}/{word}/", blocked))
    return create_small_df(spark, rows, schema(url=STRING, blocked=INT))
