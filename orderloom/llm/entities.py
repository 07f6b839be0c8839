"""Detect PII mentions in text and resolve each to a canonical entity."""

import ipaddress
import re
from collections.abc import Iterator

from orderloom.llm.formats import iban_remainder, luhn_remainder
from orderloom.llm.mentions import Entity, Mention
from orderloom.llm.names import find_name_mentions

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_COUNTRY_PREFIX_PATTERN = r"\+[0-9]{1,3}[ .-]?"
_AREA_CODE_PATTERN = r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[.-])"
# (entity kind, prefilter key, pattern) in order of precedence. A pattern runs only if its cheap prefilter passes.
_ENTITY_PATTERNS = tuple(
    (kind, prefilter_key, re.compile(pattern))
    for kind, prefilter_key, pattern in (
        (
            "private_key",
            "-",
            r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s++[\w-]++: .*+)*+\s*+"
            r"(?P<value>[A-Za-z0-9+/=]++(?:\s++[A-Za-z0-9+/=]{16,}+)*+(?:\s++[A-Za-z0-9+/=]++(?=\s*+[-=]))?)",
        ),
        (
            "email",
            "@",
            r"(?<![\w.+-])(?P<value>[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})",
        ),
        (
            "secret",
            "",
            r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?"
            r"(?P<value>(?=[\w+/-]{0,64}[0-9]|(?<=[\"']))[\w+/-]{8,})",
        ),
        (
            "secret",
            "",
            r"\b(?:AKIA|gh[pousr]_|sk-|xox[abp]-)(?P<value>[A-Za-z0-9]{16,})",
        ),
        (
            "iban",
            "0",
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b",
        ),
        (
            "ipv6",
            ":",
            r"(?<![\w:])(?P<value>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?:::)?)(?!:?\w)",
        ),
        (
            "ipv4",
            "0",
            rf"(?<![0-9])(?<![0-9]\.)(?P<value>{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}})(?!\.?[0-9])",
        ),
        (
            "phone",
            "0",
            rf"(?P<value>(?:{_COUNTRY_PREFIX_PATTERN})?{_AREA_CODE_PATTERN}[0-9]{{3}}[.-][0-9]{{4}})",
        ),
        (
            "phone",
            "0",
            rf"(?P<value>{_COUNTRY_PREFIX_PATTERN}(?:\([0-9]{{1,4}}\) ?)?[0-9](?:[ .-]?[0-9]){{6,11}})(?![0-9])",
        ),
        (
            "card",
            "0",
            r"(?<![0-9])(?P<value>[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\2[0-9]{4}\2[0-9]{4})(?![0-9])",
        ),
        (
            "card",
            "0",
            r"(?<![0-9])(?P<value>[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
        ),
        ("ssn", "0", r"(?<![0-9-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9-])"),
        (
            "phone",
            "0",
            r"(?P<value>0(?<![\w.,/-]0)(?<![0-9] 0)[1-9][0-9]{1,3}[ /][0-9]{3,4} ?[0-9]{4})(?! ?[0-9])",
        ),
        (
            "phone",
            "0",
            r"(?i:\b(?:tel|phone|mobile|call))\W{1,3}(?P<value>[0-9](?:[ .-]?[0-9]){6,11})(?![0-9])",
        ),
    )
)
_DIGIT_RE = re.compile("[0-9]")
# One- and two-digit country calling codes are listed explicitly. All others have three digits.
_COUNTRY_CODE_RE = re.compile(
    r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"
)
_CARD_NETWORK_PREFIXES = ("2", "3", "4", "5", "6")
_STANDARD_CARD_LENGTH = 16
_CARD_CONTEXT_RE = re.compile(
    r"(?i)\b(?:card|visa|mastercard|amex|credit|debit)\b[^0-9\n]{0,20}\Z"
)
_BEFORE_FRACTION = re.compile(r"(?<![0-9.])[0-9]{1,3}\.\Z")
_AFTER_TIME = re.compile(r" (?:[mnµ]s|microseconds)\b")
_CONTEXT_CHARS = 32


def find_mentions(text: str) -> list[Mention]:
    """Return the non-overlapping PII mentions in the text, sorted by position."""
    candidates = [*_find_pattern_mentions(text), *find_name_mentions(text)]
    covered = bytearray(len(text) if candidates else 0)
    mentions = []
    for mention in candidates:
        if covered.find(1, mention.start, mention.end) < 0:
            covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
            mentions.append(mention)
    return sorted(mentions)


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    has_digit = bool(_DIGIT_RE.search(text))
    passes_prefilter = {
        "@": "@" in text,
        "0": has_digit,
        ":": has_digit and ":" in text,
        "-": "-----" in text,
    }
    passes_prefilter[""] = has_digit or "=" in text or ":" in text
    for kind, prefilter_key, pattern in _ENTITY_PATTERNS:
        for match in pattern.finditer(text) if passes_prefilter[prefilter_key] else ():
            if value := _canonicalize_match(kind, match):
                yield Mention(*match.span("value"), Entity(kind, value))


def _canonicalize_match(kind: str, match: re.Match) -> str | None:
    """Return the canonical value of the matched entity, or None for a false positive."""
    raw_value = match["value"]
    alnum_value = "".join(filter(str.isalnum, raw_value))
    if kind in ("email", "secret", "ipv4"):
        return alnum_value and (raw_value.lower() if kind == "email" else raw_value)
    if kind == "ipv6":
        return _expand_ipv6(raw_value) if _DIGIT_RE.search(raw_value) else None
    if kind == "phone":
        has_country_code = raw_value.startswith("+") or (
            len(alnum_value) == 11 and alnum_value.startswith("1")
        )
        return alnum_value[
            _COUNTRY_CODE_RE.match(alnum_value).end() if has_country_code else 0 :
        ].lstrip("0")
    if kind == "iban":
        return alnum_value if iban_remainder(alnum_value) == 1 else None
    return alnum_value if kind != "card" or _is_card(alnum_value, match) else None


def _is_card(digits: str, match: re.Match) -> bool:
    """Return whether the digits are likely a payment card number.

    Accept numbers that have a known network prefix and a valid Luhn checksum, follow a card keyword, or have
    16 digits (possibly a mistyped card number). Reject decimal fractions and durations.
    """
    left_context = match.string[max(match.start() - _CONTEXT_CHARS, 0) : match.start()]
    if _BEFORE_FRACTION.search(left_context) or _AFTER_TIME.match(
        match.string, match.end()
    ):
        return False
    is_valid = digits.startswith(_CARD_NETWORK_PREFIXES) and luhn_remainder(digits) == 0
    return (
        is_valid
        or len(digits) == _STANDARD_CARD_LENGTH
        or bool(_CARD_CONTEXT_RE.search(left_context))
    )


def _expand_ipv6(address: str) -> str | None:
    try:
        return ":".join(
            group.lstrip("0") or "0"
            for group in ipaddress.IPv6Address(address).exploded.split(":")
        )
    except ValueError:
        return None
