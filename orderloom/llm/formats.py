"""A keyed format-preserving permutation over all values that share a format.

Each value is ranked as a mixed-radix integer, with one alphabet per slot of its format. A Feistel network permutes the
ranks, and out-of-range results are permuted again until they fall within the domain (cycle walking; Black and Rogaway,
"Ciphers with arbitrary finite domains", 2002). Formats are disjoint.
"""

import hashlib
import math
import random
import string
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

from orderloom.llm.mentions import Entity, detect_script

# Characters are substituted within their own alphabet. The hex variant separates a-f so that hex strings stay valid.
_ALPHABETS = (
    string.ascii_lowercase,
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
)
_HEX_SPLIT_ALPHABETS = (string.ascii_lowercase[:6], string.ascii_lowercase[6:])
_ROUNDS = 10
# Collisions are negligible beyond this many characters, so the remaining slots are sampled instead of permuted.
_PERMUTED_SLOTS = 64
# Larger domains are split into subdomains of at least this size so that positions fit in Spark's 64-bit integers.
_DOMAIN_SIZE = 1 << 60


class FormatDomain:
    """A permuted domain of ``size`` values that share an entity's format.

    ``position`` is the entity's index in the domain, and ``name`` identifies the format and subdomain.
    """

    def __init__(self, key: bytes, entity: Entity):
        parts, self._alphabets = zip(*_split_into_slots(entity))
        self._kind = entity.kind
        self._check = entity.kind == "card" and luhn_remainder(entity.value)
        variable_slots = [
            slot for slot, alphabet in enumerate(self._alphabets) if len(alphabet) > 1
        ]
        self._permuted = variable_slots[:_PERMUTED_SLOTS]
        overflow_parts = [parts[slot] for slot in variable_slots[_PERMUTED_SLOTS:]]
        format_spec = (
            entity.kind,
            self._check,
            [(alphabet[0], len(alphabet)) for alphabet in self._alphabets],
            overflow_parts,
        )
        self._key = hashlib.blake2b(repr(format_spec).encode(), key=key).digest()
        self._values = math.prod(len(self._alphabets[slot]) for slot in self._permuted)

        rank = 0
        for slot in self._permuted:
            rank = rank * len(self._alphabets[slot]) + self._alphabets[slot].index(
                parts[slot]
            )
        permuted_rank = self._shuffled(rank, range(_ROUNDS))
        last_subdomain = max(self._values // _DOMAIN_SIZE - 1, 0)
        subdomain = min(permuted_rank // _DOMAIN_SIZE, last_subdomain)
        self._start = subdomain * _DOMAIN_SIZE
        self.name = hashlib.blake2b(
            str(subdomain).encode(), key=self._key, digest_size=16
        ).digest()
        self.size = (
            _DOMAIN_SIZE if subdomain < last_subdomain else self._values - self._start
        )
        self.position = permuted_rank - self._start

    def value_at(self, position: int) -> str:
        """Return the value at ``position``. IBANs get valid check digits; cards keep the original's Luhn remainder."""
        rank = self._shuffled(self._start + position, range(_ROUNDS)[::-1])
        rng = random.Random(self._key + str(rank).encode())
        parts = [rng.choice(alphabet) for alphabet in self._alphabets]
        for slot in reversed(self._permuted):
            rank, symbol_index = divmod(rank, len(self._alphabets[slot]))
            parts[slot] = self._alphabets[slot][symbol_index]
        value = "".join(parts)
        if self._kind == "iban":
            return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
        if self._kind == "card":
            return next(
                value + digit
                for digit in string.digits
                if luhn_remainder(value + digit) == self._check
            )
        return value

    def _shuffled(self, rank: int, rounds: range) -> int:
        """Apply the Feistel network with cycle walking. Rounds are self-inverse, so reversing them inverts it."""
        half_bits = max(((self._values - 1).bit_length() + 1) // 2, 1)
        while True:
            halves = list(divmod(rank, 1 << half_bits))
            for round_index in rounds:
                digest = hashlib.blake2b(
                    f"{round_index} {halves[1 - round_index % 2]}".encode(),
                    key=self._key,
                ).digest()
                halves[round_index % 2] ^= int.from_bytes(digest) % (1 << half_bits)
            if (rank := halves[0] << half_bits | halves[1]) < self._values:
                return rank


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 when the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


@cache
def alphabet_of(character: str, letters: tuple[str, ...] = _ALPHABETS) -> str:
    """Return a character's substitution alphabet: digits, letters of the same script and case, or only itself."""
    standard_alphabets = (string.digits, *letters, *map(str.upper, letters))
    if matches := [
        alphabet for alphabet in standard_alphabets if character in alphabet
    ]:
        return matches[0]
    if not character.isalnum():
        return character
    char_class = (unicodedata.category(character), detect_script(character))
    block_start = ord(character) // 256 * 256
    candidates = sorted(
        set(map(chr, range(block_start, block_start + 256))).difference(
            *standard_alphabets
        )
    )
    return "".join(
        char
        for char in candidates
        if (unicodedata.category(char), detect_script(char)) == char_class
    )


def _split_into_slots(entity: Entity) -> list[tuple[str, Sequence[str]]]:
    """Split an entity's value into (part, alphabet) pairs, excluding its check digits."""

    def make_variable_slots(text: str, letters: tuple[str, ...] = _ALPHABETS) -> list:
        return [(character, alphabet_of(character, letters)) for character in text]

    def make_fixed_slot(text: str) -> list:
        return [(text, (text,))]

    def make_group_slots(
        separator: str, get_alphabet: Callable[[int, int], Sequence[str]]
    ) -> list:
        groups = (
            (group, get_alphabet(len(group), len(group.lstrip("0"))))
            for group in value.split(separator)
        )
        return [
            slot for group in groups for slot in (group, *make_fixed_slot(separator))
        ][:-1]

    kind, value = entity
    if kind == "ipv4":
        return make_group_slots(".", _get_octet_alphabet)
    if kind == "ipv6":
        return make_group_slots(":", _get_hextet_alphabet)
    if kind == "email":
        address, dot, tld = value.rpartition(".")
        return make_variable_slots(address) + make_fixed_slot(dot + tld)
    if kind == "iban":
        return make_fixed_slot(value[:2] + "00") + make_variable_slots(value[4:])
    if kind == "card":
        # Preserve the leading digits, which identify the card network.
        return make_fixed_slot(value[:2]) + make_variable_slots(value[2:-1])
    if kind == "phone":
        return [
            (value[0], "1" if value[0] == "1" else string.digits[2:]),
            *make_variable_slots(value[1:]),
        ]
    return make_variable_slots(value, _HEX_SPLIT_ALPHABETS)


@cache
def _get_octet_alphabet(width: int, digits: int) -> Sequence[str]:
    """Return the IPv4 octets with ``digits`` significant digits, zero-padded to ``width``."""
    return tuple(
        f"{number:0{width}}"
        for number in range(256)
        if len(str(number)) == max(digits, 1)
    )


@cache
def _get_hextet_alphabet(width: int, digits: int) -> Sequence[str]:
    """Return the IPv6 hextets with ``digits`` significant digits, zero-padded to ``width``.

    Zero maps only to itself because compressed notation may omit it.
    """
    return tuple(
        f"{number:0{width}x}" for number in range(16**digits // 16, 16**digits)
    )
