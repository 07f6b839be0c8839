"""Synthetic replacement names that preserve the gender and script of the original."""

import hashlib
import random
import re
from collections.abc import Sequence

from orderloom.llm.formats import alphabet_of
from orderloom.llm.mentions import Entity, detect_script
from orderloom.llm.names import FAMILY_NAMES, FEMALE, GIVEN_NAMES, MALE

# Names too common to identify an individual are permuted within their own pool.
SUBSTITUTION_POOLS = {
    name: names
    for names in (*map(str.split, GIVEN_NAMES.values()), *FAMILY_NAMES.values())
    for name in names
}

# Consonants, vowels and gendered given-name suffixes, by script.
_PHONEMES = {
    "LATIN": ("bdfgklmnprstv", "aeiou", {FEMALE: "a", MALE: "o"}),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу", {FEMALE: "а", MALE: ""}),
    "GREEK": ("βγδζκλμνπρστ", "αειοη", {FEMALE: "α", MALE: "ος"}),
    "ARABIC": ("بتجحدرسفقكلمن", "اوي", {FEMALE: "ة", MALE: ""}),
}
# Common given-name characters by gender, for scripts with one syllable per character.
_SYLLABLES = {
    "CJK": {FEMALE: "芳娜敏静丽艳娟霞秀英慧婷", MALE: "伟强磊军洋勇杰涛明超刚辉"},
    "HANGUL": {FEMALE: "지은미연아희영수", MALE: "준민호현우철훈석"},
}
# Gendered suffixes of Cyrillic and Greek surnames and patronymics.
_SURNAME_SUFFIX_RE = re.compile(
    "(?:овна|евна|ович|евич|ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης|η)?$"
)
_NAME_PREFIX_RE = re.compile("(?:[od]'|[ae]l-)?")


def generate_synthetic_name(key: bytes, entity: Entity, attempt: int = 0) -> str:
    """Generate a pronounceable name of roughly the original length. Later attempts produce longer names."""
    kind, value = entity
    if kind == "initial" or value in SUBSTITUTION_POOLS:
        return _next_in_cycle(
            key,
            value,
            alphabet_of(value) if kind == "initial" else SUBSTITUTION_POOLS[value],
        )
    rng = random.Random(
        hashlib.blake2b(repr((value, attempt)).encode(), key=key).digest()
    )
    prefix = _NAME_PREFIX_RE.match(value)[0]
    name_type = kind.removesuffix("_name")
    name = prefix + "-".join(
        _generate_word(rng, word, name_type, attempt // 2)
        for word in value[len(prefix) :].split("-")
    )
    return (
        generate_synthetic_name(key, entity, attempt + 1)
        if name in SUBSTITUTION_POOLS
        else name
    )


def _generate_word(
    rng: random.Random, word: str, name_type: str, extra_syllables: int
) -> str:
    script = detect_script(word)
    if script in _SYLLABLES:
        given_name_chars = _SYLLABLES[script].get(name_type) or "".join(
            _SYLLABLES[script].values()
        )
        return "".join(
            rng.choices(
                FAMILY_NAMES[script] if name_type == "family" else given_name_chars,
                k=len(word) + extra_syllables,
            )
        )
    consonants, vowels, given_name_suffixes = _PHONEMES.get(script, _PHONEMES["LATIN"])
    suffix = _SURNAME_SUFFIX_RE.search(word[-4:])[0] or given_name_suffixes.get(
        name_type, ""
    )
    num_syllables = max(2, (len(word) - len(suffix)) // 2) + extra_syllables
    stem = "".join(
        rng.choice(consonants) + rng.choice(vowels) for _ in range(num_syllables)
    )
    return stem + rng.choice(consonants) + suffix


def _next_in_cycle(key: bytes, name: str, pool: Sequence[str]) -> str:
    cycle = sorted(
        pool,
        key=lambda candidate: hashlib.blake2b(candidate.encode(), key=key).digest(),
    )
    return cycle[(cycle.index(name) + 1) % len(cycle)]
