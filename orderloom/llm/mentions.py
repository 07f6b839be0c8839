"""Result types and helpers shared by the PII detectors."""

import unicodedata
from typing import NamedTuple


class Entity(NamedTuple):
    """The entity a mention refers to. ``value`` is normalized to ignore case, separators and dialling prefixes."""

    kind: str
    value: str


class Mention(NamedTuple):
    start: int
    end: int
    entity: Entity


def detect_script(word: str) -> str:
    """Return the Unicode script name of the word's first character, such as ``LATIN``."""
    return unicodedata.name(word[0], "LATIN").split()[0]
