"""Signature rules turned into a few constant regex patterns.

A rule set of ~1,500 regexes would cost ~1,500 regex searches per user agent
if each rule were its own ``rlike``. Instead the rules are folded into a small
number of constant alternations that Spark compiles once per task:

* rules that start with a literal (``zentrixbot``, ``go-http-client/\\d``) are
  merged into a prefix tree, so at each position of the UA only the branches
  whose first letters match are tried;
* anchored rules, rules with a top-level ``|`` and other shapes are kept whole
  inside ``(?:...)``;
* rules using backreferences, named groups or inline flags cannot share a
  pattern and get an ``rlike`` of their own.

Each rule is matched as an unanchored, case-insensitive, Unicode-aware
search, with the pattern exactly as stored (outer spaces are significant).
Patterns are split into chunks below the JVM's limit on string constants so
that whole-stage code generation keeps working.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksift.functions.useragent import UNICODE_NOCASE

# Largest pattern string put into one ``rlike``; class-file string constants
# must stay below 64 KiB.
MAX_PATTERN_CHARS = 20_000

_LITERAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyz0123456789 _/,;:=-'\"!@%&~<>")
_QUANTIFIERS = frozenset("?*+{")
_NEEDS_OWN_PATTERN = re.compile(r"\\[1-9]|\\k<|\(\?<[A-Za-z]|\(\?[A-Za-z-]")


@dataclass(frozen=True)
class Rule:
    rule_id: int
    priority: int
    pattern: str
    category: str | None = None


def needs_own_pattern(pattern: str) -> bool:
    """True for rules that cannot be merged with others: backreferences,
    named groups and inline flags change meaning inside an alternation."""
    return bool(_NEEDS_OWN_PATTERN.search(pattern))


def _scan(pattern: str):
    """Yield ``(index, char, depth)`` for characters outside escapes and
    character classes; depth counts open groups before the character."""
    depth, in_class, i = 0, False, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
            if pattern[i + 1:i + 2] == "]":
                i += 1
        else:
            if ch == ")":
                depth -= 1
            yield i, ch, depth
            if ch == "(":
                depth += 1
        i += 1


def has_top_level_bar(pattern: str) -> bool:
    """True when ``|`` splits the whole pattern (outside groups and classes)."""
    return any(ch == "|" and d == 0 for _, ch, d in _scan(pattern))


def split_top_level(pattern: str) -> list[str]:
    """``a|b`` as ``[a, b]``: a search for the whole is a search for either."""
    cuts = [i for i, ch, d in _scan(pattern) if ch == "|" and d == 0]
    if not cuts:
        return [pattern]
    bounds = [-1] + cuts + [len(pattern)]
    return [pattern[bounds[k] + 1:bounds[k + 1]] for k in range(len(bounds) - 1)]


def leading_lookarounds(pattern: str) -> tuple[str, str]:
    """Split leading ``(?=..)``/``(?!..)`` groups from the rest of a pattern."""
    end = 0
    while pattern.startswith(("(?=", "(?!"), end):
        close = next((i for i, ch, d in _scan(pattern[end:]) if ch == ")" and d == 0), None)
        if close is None:
            break
        end += close + 1
    return pattern[:end], pattern[end:]


_LEADING_ATOM = re.compile(r"^(\[(?:\\.|[^\]\\])+\]|\\[dDwWsS]|\.)([+*])(?![?+])")


def trimmed_for_search(pattern: str) -> str:
    """For a yes/no search, a leading single-atom repeat adds nothing: if
    ``[a-z]+x`` matches anywhere, so does ``[a-z]x`` (from the last letter),
    and the converse holds; a leading ``X*`` can be dropped entirely. This
    spares the backtracking of a greedy run at every start position."""
    m = _LEADING_ATOM.match(pattern)
    if not m or needs_own_pattern(pattern):
        return pattern
    atom, op = m.group(1), m.group(2)
    rest = pattern[m.end():]
    if op == "*" and not rest:
        return pattern
    return (atom + rest) if op == "+" else rest


def guarded(pattern: str) -> str:
    """A pattern equal to ``pattern`` that fails fast where it cannot match:
    when leading lookarounds are followed by a literal, that literal is
    checked first, so ``(?=.*probe)uptime`` scans ahead only where
    ``uptime`` starts."""
    looks, rest = leading_lookarounds(pattern)
    if not looks:
        return pattern
    prefix, _ = literal_prefix(rest)
    return f"(?={rest[:len(prefix)]}){pattern}" if prefix else pattern


def literal_prefix(pattern: str) -> tuple[str, str]:
    """Split a pattern into a lower-cased literal prefix and the remaining
    regex. Anchored patterns and patterns with a top-level ``|`` have no
    prefix."""
    if pattern.startswith("^") or has_top_level_bar(pattern):
        return "", pattern
    i = 0
    while i < len(pattern):
        ch = pattern[i].lower() if pattern[i].isascii() else pattern[i]
        if ch not in _LITERAL_CHARS:
            break
        if i + 1 < len(pattern) and pattern[i + 1] in _QUANTIFIERS:
            break
        i += 1
    return pattern[:i].lower(), pattern[i:]


# An escape, a character class, a repeat count, or one character.
_TOKEN = re.compile(r"\\.|\[\^?\]?(?:\\.|[^\]\\])*\]|\{[^}]*\}|.", re.DOTALL)


def required_literal(pattern: str) -> str:
    """The longest lower-cased ASCII text that every match of ``pattern``
    contains, ``''`` when none is certain. The pattern must have no top-level
    ``|``. Groups, classes and repeated characters end a run of text."""
    if needs_own_pattern(pattern):
        return ""
    tokens = _TOKEN.findall(pattern)
    best, run, depth = "", "", 0
    for token, following in zip(tokens, tokens[1:] + [""]):
        if re.fullmatch(r"\\[^\WdDwWsSbB]", token):
            return ""  # such as \\x41 or \\Q...\\E, where the next characters mean something else
        depth += (token == "(") - (token == ")")
        escaped = token[0] == "\\" and not token[-1].isalnum()
        plain = escaped or (len(token) == 1 and token not in ".^$|?*+()")
        if depth == 0 and plain and token.isascii() and following[:1] not in ("?", "*", "{"):
            run += token[-1].lower()
            if following != "+":
                continue
        best, run = max(best, run, key=len), ""
    return max(best, run, key=len)


class _Trie:
    __slots__ = ("children", "tails", "terminal")

    def __init__(self):
        self.children: dict[str, _Trie] = {}
        self.tails: set[str] = set()
        self.terminal = False

    def add(self, prefix: str, tail: str) -> None:
        node = self
        for ch in prefix:
            node = node.children.setdefault(ch, _Trie())
        if tail:
            node.tails.add(tail)
        else:
            node.terminal = True

    def regex(self) -> str:
        # A literal that ends here already decides a yes/no search; anything
        # longer below it cannot change the answer.
        if self.terminal:
            return ""
        parts = [f"(?:{t})" for t in sorted(self.tails)]
        parts += [ch + child.regex() for ch, child in sorted(self.children.items())]
        if len(parts) == 1:
            return parts[0]
        return "(?:" + "|".join(parts) + ")"


def _alternation(patterns: list[str]) -> str:
    trie = _Trie()
    for p in patterns:
        prefix, tail = literal_prefix(p)
        if prefix:
            trie.add(prefix, tail)
        else:
            trie.add("", guarded(tail))
    return trie.regex()


def _gate(prefixed: list[str]) -> str:
    """A lookahead on the possible first characters of literal-prefixed
    patterns: at most positions of a UA one class test fails instead of a
    loop over every branch of the tree."""
    firsts = sorted({literal_prefix(p)[0][0] for p in prefixed})
    return "(?=[" + "".join(c if c.isalnum() else "\\" + c for c in firsts) + "])"


def combined_patterns(patterns, max_chars: int = MAX_PATTERN_CHARS) -> list[str]:
    """A few regexes, each prefixed with the Unicode case-insensitive flags,
    such that a string matches one of them exactly when it matches one of
    ``patterns``. Empty patterns are ignored.

    Patterns that start with a literal go into prefix trees behind a
    first-character gate; the others share one ungated alternation; those
    that cannot share a pattern stand alone."""
    own, pieces = [], set()
    for p in set(patterns):
        if not p:
            continue
        if needs_own_pattern(p):
            own.append(p)
        else:
            pieces.update(trimmed_for_search(x) for x in split_top_level(p) if x)
    prefixed = sorted((p for p in pieces if literal_prefix(p)[0]), key=lambda p: (literal_prefix(p)[0], p))
    bare = sorted(p for p in pieces if not literal_prefix(p)[0] and not p.startswith("^"))
    anchored = sorted(p[1:] for p in pieces if p.startswith("^"))
    if anchored:
        # One "^" for all start-anchored rules: past the first position it
        # fails at once instead of once per rule.
        bare.append("^" + _alternation(anchored))
    out = []
    for group, gated in ((prefixed, True), (bare, False)):
        batch, size = [], 0
        for p in group + [None]:
            if batch and (p is None or size + len(p) + 8 > max_chars):
                body = _alternation(batch)
                out.append(UNICODE_NOCASE + (_gate(batch) + body if gated else body))
                batch, size = [], 0
            if p is not None:
                batch.append(p)
                size += len(p) + 8
    out += [UNICODE_NOCASE + p for p in sorted(own)]
    return out


def any_match(ua: Column, patterns) -> Column:
    """True when ``ua`` matches any of ``patterns``; false for null or no rules."""
    regexes = combined_patterns(patterns)
    if not regexes:
        return F.lit(False)
    hit = reduce(lambda a, b: a | b, [ua.rlike(r) for r in regexes])
    return F.coalesce(hit, F.lit(False))


class RuleMatcher:
    """Vote and category expressions for one detector's rules."""

    def __init__(self, rules: list[Rule]):
        self.rules = sorted(rules, key=lambda r: (r.priority, r.rule_id))

    @property
    def patterns(self) -> list[str]:
        return [r.pattern for r in self.rules]

    def vote(self, ua: Column) -> Column:
        return any_match(ua, self.patterns)

    def _runs(self) -> list[tuple[str, list[str]]]:
        runs: list[tuple[str, list[str]]] = []
        for r in self.rules:
            cat = r.category or ""
            if runs and runs[-1][0] == cat:
                runs[-1][1].append(r.pattern)
            else:
                runs.append((cat, [r.pattern]))
        return runs

    def category(self, ua: Column) -> Column:
        """Category of the matching rule with the lowest priority, ties to the
        lowest rule id; ``''`` when no rule matches or its category is null.

        Rules are taken in that order and consecutive rules with the same
        category form one run; the first run that matches decides. When every
        rule is position-safe (:func:`position_safe`), one regex finds that
        run: the UA is prefixed with a fixed pad, and alternative ``k`` looks
        past the pad for run ``k`` and then consumes ``k`` pad characters, so
        the length of the match is the run's number. Otherwise the runs are
        searched by halves with one folded pattern per half."""
        runs = self._runs()
        if not runs:
            return F.lit("")
        every = [p for _, pats in runs for p in pats]
        if all(position_safe(p) for p in every):
            found = _first_run_by_length(ua, runs)
        else:
            found = _first_run_by_halves(ua, runs)
        return F.when(any_match(ua, every), F.coalesce(found, F.lit(""))).otherwise(F.lit(""))


# Pad put before a UA to number the alternatives of a first-match pattern.
PAD_CHARS = 255
_POSITION_UNSAFE = re.compile(r"\\[AGZz]|\(\?<[=!]|\(\?[a-zA-Z-]*m")


def position_safe(pattern: str) -> bool:
    """True when a rule cannot tell whether characters precede the UA: no
    lookbehind, no anchor other than a leading ``^``, no multi-line flag."""
    if needs_own_pattern(pattern) or _POSITION_UNSAFE.search(pattern):
        return False
    body = pattern[1:] if pattern.startswith("^") else pattern
    return not any(ch in "^$" for _, ch, _ in _scan(body))


def _run_alternative(pats: list[str], k: int) -> str:
    inner = []
    for p in pats:
        for piece in split_top_level(p):
            if piece.startswith("^"):
                inner.append(piece[1:])
                continue
            inner.append("[\\s\\S]*?(?:" + guarded(piece) + ")")
    return "(?=[\\s\\S]{%d}(?:%s))[\\s\\S]{%d}" % (PAD_CHARS, "|".join(inner), k)


def _first_run_by_length(ua: Column, runs) -> Column:
    subject = F.concat(F.lit("\u0000" * PAD_CHARS), ua)
    chunks, chunk, size = [], [], 0
    for cat, pats in runs:
        alt_size = sum(len(p) for p in pats) + 40 * len(pats) + 40
        if chunk and (len(chunk) == PAD_CHARS or size + alt_size > MAX_PATTERN_CHARS):
            chunks.append(chunk)
            chunk, size = [], 0
        chunk.append((cat, pats))
        size += alt_size
    chunks.append(chunk)
    expr = None
    for chunk in chunks:
        alternatives = [_run_alternative(pats, k + 1) for k, (_, pats) in enumerate(chunk)]
        pattern = UNICODE_NOCASE + "^(?:" + "|".join(alternatives) + ")"
        index = F.length(F.regexp_extract(subject, pattern, 0))
        cats = F.array(*[F.lit(c) for c, _ in chunk])
        value = F.when(index > 0, F.element_at(cats, index))
        expr = value if expr is None else F.coalesce(expr, value)
    return expr


def _first_run_by_halves(ua: Column, runs) -> Column:
    if len(runs) == 1:
        cat, pats = runs[0]
        return F.when(any_match(ua, pats), F.lit(cat))
    mid = len(runs) // 2
    left = [p for _, pats in runs[:mid] for p in pats]
    return F.when(any_match(ua, left), _first_run_by_halves(ua, runs[:mid])).otherwise(
        _first_run_by_halves(ua, runs[mid:]))
