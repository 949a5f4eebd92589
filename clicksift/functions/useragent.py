"""Column expressions on user-agent (UA) strings.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex flags that make matching case-insensitive with Unicode case
# folding and make \b, \d, \s and \w follow Unicode rules.
UNICODE_NOCASE = "(?iU)"

# Real devices and apps whose names contain "bot": CUBOT phones, Abbott
# apps, the BOTIM messenger and robot vacuums. They are exempt from voting.
ALLOWLIST_PATTERN = r"cubot|abbott|botim|robot\s*vacuum"

# The keyword detector's alternatives, in their published order: crawler
# words, HTTP client libraries, browser automation, audit and uptime tools,
# API tools and scanners, link previews, generic words, consent scanners.
KEYWORD_ALTERNATIVES = (
    r"bot\b", r"\bbots\b", "crawl", "spider", "scrap", "slurp", "fetcher", "archiver",
    "curl/", r"\bwget\b", "python-requests", "python-urllib", "aiohttp", "httpx",
    "go-http-client", "okhttp", "axios", "node-fetch", r"got\s*\(", r"\bbun/", r"\bdeno/",
    r"java/\d", "apache-httpclient", "libwww-perl", "guzzlehttp", "restsharp",
    "scrapy", "selenium", "phantomjs", "headlesschrome", "puppeteer", "playwright",
    "lighthouse", "pagespeed", "gtmetrix", "pingdom", "uptime", "statuscake",
    "postmanruntime", "insomnia", "powershell", "winhttp", "zgrab", "masscan",
    "facebookexternalhit", "whatsapp", "telegrambot", "discordbot", "slackbot",
    "preview", "validator", "monitoring", "healthcheck",
    "onetrust", "cookiebot", "usercentrics", "trustarc", "osano", "didomi", "termly",
)
KEYWORD_PATTERN = "|".join(KEYWORD_ALTERNATIVES)


def ua_key(ua: Column | str) -> Column:
    """The identity of a UA for dedup and joins: trim outer U+0020 spaces,
    then lower-case. Tabs and no-break spaces are kept, as Spark's ``trim``
    removes only spaces."""
    col = F.col(ua) if isinstance(ua, str) else ua
    return F.lower(F.trim(col))


def search(ua: Column, pattern: str) -> Column:
    """Unanchored, case-insensitive, Unicode-aware regex search; false for null."""
    return F.coalesce(ua.rlike(UNICODE_NOCASE + pattern), F.lit(False))


def allowlisted(ua: Column) -> Column:
    """True for UAs of real devices or apps that merely look like bots."""
    return search(ua, ALLOWLIST_PATTERN)


def keyword_vote(ua: Column) -> Column:
    """Vote of the fixed keyword detector. The alternatives are folded by
    their literal prefixes (see :mod:`clicksift.functions.rules`), which
    answers the same yes/no search with fewer steps per position."""
    from clicksift.functions.rules import any_match
    return any_match(ua, KEYWORD_ALTERNATIVES)
