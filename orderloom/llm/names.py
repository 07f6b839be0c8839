"""Detect full person names in text, including middle names, initials, particles and apostrophes.

A sequence of capitalised words is treated as a name if a title, known given name, middle initial or context cue
supports it, or if no heuristic rules it out. Each part of a detected name is then matched throughout the text.
"""

import re
import string
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby

from orderloom.llm.mentions import Entity, Mention

FEMALE, MALE = "female", "male"

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): "aisha alice ana anna barbara camille carmen chloé claudia elena elizabeth emily emma fatima "
    "grace hannah helen isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria marie mary "
    "nancy olivia patricia priya sarah sofia sophie susan ursula",
    (
        "LATIN",
        MALE,
    ): "ahmed ali andrew antonio carlos charles christopher daniel david george hans jacques james "
    "javier jean john joseph josé joão juan klaus louis luis marco matthew michael mohammed omar paul pedro peter "
    "pierre raj richard robert stefan steven thomas william wolfgang",
    (
        "CYRILLIC",
        FEMALE,
    ): "анна елена екатерина ирина мария наталья ольга светлана татьяна юлия",
    (
        "CYRILLIC",
        MALE,
    ): "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
    ("GREEK", FEMALE): "αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία",
    ("GREEK", MALE): "γεώργιος γιάννης δημήτρης κώστας νίκος παναγιώτης χρήστος",
    ("ARABIC", FEMALE): "خديجة زينب سارة سلمى عائشة فاطمة ليلى مريم",
    ("ARABIC", MALE): "أحمد إبراهيم حسين خالد عبدالله علي محمد محمود مصطفى يوسف",
}
GENDERS = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names.split()
}
# The most common single-character family names, by script.
FAMILY_NAMES = {
    "CJK": "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林罗郑梁谢宋唐许韩邓冯曹彭",
    "HANGUL": "김이박최정강조윤장임한오서신권",
}
# Honorifics and the gender they imply. Those on the last three lines come after the name.
TITLES = {
    **dict.fromkeys(
        "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία السيدة الدكتورة".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Mr Sir Monsieur Herr Señor Sr Господин Κύριος السيد الدكتور".split(), MALE
    ),
    **dict.fromkeys("Dr Prof Doctor Professor".split(), ""),
    **dict.fromkeys("女士 小姐".split(), FEMALE),
    **dict.fromkeys("先生".split(), MALE),
    **dict.fromkeys("教授 博士 医生 老师 さん 씨".split(), ""),
}
_PARTICLES = "von van der den de del della di da dos du la le ter bin ibn al".split()

# Capitalised words that are not names: common sentence starters, weekdays and months.
_NAME_STOPWORDS = frozenset(
    "a after all also an and as ask at because before both but by call contact dear did does for from he hello here hi "
    "how however i if in is it its later meet my no not now of on once or our per please see she since so tell thank "
    "thanks that the their then there these they this to today tomorrow was we what when where which while who why "
    "with yes yesterday you your monday tuesday wednesday thursday friday saturday sunday january february march "
    "july september october november december das der die ein eine und el la las los una y le les un une et".split()
)
# Words that mark a capitalised sequence as an organisation, place or document.
_NON_PERSON_WORDS = frozenset(
    "act agency agreement airport association avenue bank center centre church city college commons company corp "
    "corporation council county court department east foundation group hospital hotel inc institute island kingdom "
    "lake license limited ltd ministry mount museum national new north office party policy public republic reserved "
    "rights river road san school service services south square states street terms union united university "
    "west".split()
)
_BEFORE_PERSON_RE = re.compile(
    r"(?i)\b(?:dear|hello|named|signed|regards,|sincerely,|name is|name:|author:)\s+\Z"
)
_BEFORE_NON_PERSON_RE = re.compile(
    r"(?i)\b(?:a|an|the|this|in|at|near|das|dem|den|der|des|die|eine?|im|el|la|los|les?|en) \Z"
)
_AFTER_PERSON_RE = re.compile(
    r",? (?:said|says|told|asked|wrote|replied|called|was born|who|\(?aged? \d|<\S+@)\b"
)
_SENTENCE_START_RE = re.compile(r"(?:\A|[^\w\s,;]|\n)\s*\Z")
_CONTEXT_CHARS = 16
_TYPICAL_NAME_WORD_COUNTS = range(2, 5)

_UPPER_PATTERN = f"[{''.join(filter(str.isupper, map(chr, (*range(0x530), *range(0x1E00, 0x1F00)))))}]"
_PREFIX_PATTERN = r"(?:[ODd]['’]|[ae]l-)"
_WORD_PATTERN = (
    rf"{_PREFIX_PATTERN}?{_UPPER_PATTERN}[^\W\d_]++(?:-{_UPPER_PATTERN}[^\W\d_]++)*+"
)
_PARTICLE_PATTERN = rf"(?:(?:{'|'.join(_PARTICLES)}) ){{0,2}}"
_TITLE_DOT_PATTERN = rf"(?:\.(?:{'|'.join(rf'(?<=\b{title}\.)' for title in TITLES if title.isascii())}))?"
_TOKEN_RE = re.compile(rf"(?<!\w)(?:{_WORD_PATTERN}|{_UPPER_PATTERN}(?=\.))")
_NAME_SEQUENCE_RE = re.compile(
    rf"(?<!\w){_WORD_PATTERN}(?:{_TITLE_DOT_PATTERN} (?:{_UPPER_PATTERN}\. ?){{0,3}}{_PARTICLE_PATTERN}{_WORD_PATTERN})++"
)
# Fast prefilter that lets most texts skip the much slower search for full name sequences.
_CAPITALIZED_PAIR_RE = re.compile(
    rf"{_UPPER_PATTERN}[^\W\d_]{{1,40}}+{_TITLE_DOT_PATTERN} {_PARTICLE_PATTERN}{_PREFIX_PATTERN}?{_UPPER_PATTERN}"
)

_ARABIC = "[ء-ي]"
_HAN = "[一-鿿]"
_HANGUL = "[가-힣]"
_CASELESS_SCRIPT_RE = re.compile(f"{_ARABIC}|{_HAN}|{_HANGUL}")
_ARABIC_WORD_RE = re.compile(f"{_ARABIC}+")
_ARABIC_PARTICLES = ("بن", "بنت", "ابن", "أبو", "عبد")
_ARABIC_KNOWN_WORD_PATTERN = "|".join(
    filter(_ARABIC_WORD_RE.match, (*GENDERS, *TITLES))
)
_ARABIC_PARTICLE_PATTERN = rf"(?:{'|'.join(_ARABIC_PARTICLES)})\b"
# Matches titles and known names, an optional word (not a preposition or common verb), then any particle-linked words.
_ARABIC_NAME_SEQUENCE_RE = re.compile(
    rf"\b(?:{_ARABIC_KNOWN_WORD_PATTERN})\b(?: (?:{_ARABIC_KNOWN_WORD_PATTERN})\b)*+"
    rf"(?: (?!{_ARABIC_PARTICLE_PATTERN}|(?:في|من|إلى|على|عن|مع|هو|هي|قال|قالت|كان)\b){_ARABIC}+)?"
    rf"(?:(?: {_ARABIC_PARTICLE_PATTERN})++ {_ARABIC}+)*+"
)
_CJK_NAME_RE = re.compile(
    rf"([{FAMILY_NAMES['CJK']}])({_HAN}{{0,2}}?)(?=(先生|女士|小姐|教授|博士|医生|老师))"
    rf"|(?<=我叫)({_HAN})({_HAN}{{1,2}})()|({_HAN}{{2}})({_HAN}{{0,2}})(?=(さん))"
    rf"|\b([{FAMILY_NAMES['HANGUL']}])({_HANGUL}{{1,2}})(?= ?(씨))"
)


def find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield a mention per name part: ``initial``, ``family_name``, ``female_name``, ``male_name`` or ``given_name``."""
    if _CAPITALIZED_PAIR_RE.search(text):
        yield from _resolve_coreferences(
            text, _TOKEN_RE, list(_find_capitalized_names(text))
        )
    if not text.isascii() and _CASELESS_SCRIPT_RE.search(text):
        yield from _resolve_coreferences(
            text, _ARABIC_WORD_RE, list(_find_arabic_names(text))
        )
        yield from _find_cjk_mentions(text)


def _find_capitalized_names(text: str) -> Iterator[tuple[list[re.Match], str]]:
    """Yield the words and initials of each name, with the gender implied by its titles."""
    get_lowercase_words = cache(
        lambda: {
            word.strip(string.punctuation)
            for word in set(text.split())
            if word.islower()
        }
    )
    for candidate in _NAME_SEQUENCE_RE.finditer(text):
        titles: list[str] = []
        tokens = _TOKEN_RE.finditer(text, candidate.start(), candidate.end())
        for is_non_name, group in groupby(
            tokens, lambda token: _is_non_name_token(token[0])
        ):
            parts = list(group)
            if is_non_name:
                titles = (
                    [part[0] for part in parts if part[0] in TITLES]
                    if parts[-1][0] in TITLES
                    else []
                )
            elif titles:
                yield parts, max(TITLES[title] for title in titles)
            elif name := _extract_untitled_name(text, parts, get_lowercase_words):
                yield name, ""


def _extract_untitled_name(
    text: str, parts: list[re.Match], get_lowercase_words: Callable[[], set[str]]
) -> list[re.Match]:
    """Return the ``parts`` that form a person's name. ``get_lowercase_words`` returns the text's lowercase words."""
    left_context = text[max(parts[0].start() - _CONTEXT_CHARS, 0) : parts[0].start()]
    is_sentence_start = _SENTENCE_START_RE.search(left_context)
    first_word = parts[0][0].lower()
    if (
        is_sentence_start
        and first_word not in GENDERS
        and first_word in get_lowercase_words()
    ):
        parts, left_context, is_sentence_start = parts[1:], "", False
    words = [part[0].lower() for part in parts if len(part[0]) > 1]
    if len(words) < 2 or _NON_PERSON_WORDS.intersection(
        words[:-1] if words[0] in GENDERS else words
    ):
        return []
    has_person_cue = _BEFORE_PERSON_RE.search(left_context) or _AFTER_PERSON_RE.match(
        text, parts[-1].end()
    )
    if has_person_cue or any(word in GENDERS for word in words[:-1]):
        return parts
    is_atypical = len(words) not in _TYPICAL_NAME_WORD_COUNTS or any(
        part[0].isupper() and len(part[0]) > 1 for part in parts
    )
    is_non_person = (
        is_atypical
        or _BEFORE_NON_PERSON_RE.search(left_context)
        or get_lowercase_words().intersection(words)
    )
    return [] if is_non_person or (is_sentence_start and len(parts) == 2) else parts


def _is_non_name_token(token: str) -> bool:
    return token in TITLES or (len(token) > 1 and token.lower() in _NAME_STOPWORDS)


def _find_arabic_names(text: str) -> Iterator[tuple[list[re.Match], str]]:
    for candidate in _ARABIC_NAME_SEQUENCE_RE.finditer(text):
        words = list(_ARABIC_WORD_RE.finditer(text, candidate.start(), candidate.end()))
        parts = [
            word
            for word in words
            if word[0] not in TITLES and word[0] not in _ARABIC_PARTICLES
        ]
        if parts and len(words) > 1:
            yield parts, TITLES.get(words[0][0], "")


def _resolve_coreferences(
    text: str, token_re: re.Pattern, names: list[tuple[list[re.Match], str]]
) -> Iterator[Mention]:
    """Yield the initials in ``names`` and every occurrence of their other parts. Each part gets one kind per text."""
    entities: dict[str, Entity] = {}
    for parts, gender in names:
        gender = gender or GENDERS.get(parts[0][0].lower(), "")
        for part in parts:
            if len(part[0]) == 1:
                yield Mention(*part.span(), Entity("initial", part[0]))
                continue
            entity = _build_name_entity(
                part[0], "family" if part is parts[-1] else gender
            )
            if entities.get(entity.value, entity).kind in (entity.kind, "given_name"):
                entities[entity.value] = entity
    for word in token_re.finditer(text) if entities else ():
        if entity := entities.get(_normalize_name_part(word[0])):
            yield Mention(*word.span(), entity)


def _find_cjk_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions of CJK names, family name first. Their parts are too short to match on their own."""
    entities_by_name: dict[str, tuple[Entity, Entity]] = {}
    for match in _CJK_NAME_RE.finditer(text):
        family, given, title = (group for group in match.groups() if group is not None)
        if given:
            entities_by_name.setdefault(
                match[0],
                (
                    _build_name_entity(family, "family"),
                    _build_name_entity(given, TITLES.get(title, "")),
                ),
            )
        else:
            yield Mention(*match.span(), _build_name_entity(family, "family"))
    for match in (
        re.finditer("|".join(sorted(entities_by_name, key=len, reverse=True)), text)
        if entities_by_name
        else ()
    ):
        family, given = entities_by_name[match[0]]
        family_end = match.start() + len(family.value)
        yield from (
            Mention(match.start(), family_end, family),
            Mention(family_end, match.end(), given),
        )


def _build_name_entity(part: str, role: str) -> Entity:
    value = _normalize_name_part(part)
    return Entity(f"{GENDERS.get(value) or role or 'given'}_name", value)


def _normalize_name_part(part: str) -> str:
    return part.lower().replace("’", "'")
