"""Fixed PII detection rules, looser patterns for candidate spans, and the labeling functions that vote on candidates."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

from salesmill.llm.spans import Span

_CONTEXT_CHARS = 32

# Gazetteers: common given names and surnames, email providers, and the leading digits of payment card networks.
_GIVEN_NAMES = """
    Alice Anna Barbara Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma Hans James Javier Jean Jennifer
    John Jose Joseph Juan Julia Klaus Laura Linda Lucia Maria Marie Mary Michael Patricia Paul Peter Pierre Richard
    Robert Sarah Sophie Susan Thomas Ursula William Wolfgang
""".split()
_SURNAMES = """
    Becker Bernard Brown Davis Dubois Fernandez Fischer Garcia Gonzalez Johnson Jones Lopez Martin Martinez Meyer
    Miller Moreau Petit Rodriguez Sanchez Schmidt Schneider Smith Taylor Wagner Weber Williams Wilson
""".split()
_MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail outlook proton yahoo".split()
_CARD_PREFIXES = "4|5[1-5]|2[2-7]|3[4-8]|6011|62|65"
# Non-PII gazetteers: nouns in the names of places, organisations and roles, and reserved IP ranges.
_PUBLIC_NOUNS = """
    Airport Avenue Bank Bay Bridge City College Company Customer Foundation Hall Hospital Inc Institute Lake License Ltd
    Madam Museum New Park River Road School Sir States Station Street Team University
""".split()
_NON_PERSONAL_IP_PREFIXES = r"(?:0|127|255)\."

# Context words before a span that are evidence for or against PII, in English, German, French and Spanish.
_PERSONAL_CUES = """
    account adresse address born call card carte contact correo dear e-mail email fax iban karte konto lives mobile
    name nom nombre paid phone reach ssn tarjeta tel telefon teléfono téléphone write
""".split()
_TECHNICAL_CUES = """
    barcode build checksum created doi invoice isbn order part ref release revision serial sku timestamp tracking
    updated version
""".split()
_NAME_CUES = """
    bonjour cher chère contact dear hallo hello hi hola liebe lieber name named nom nombre querida querido regards
    sincerely
""".split()
_ARTICLES_AND_PREPOSITIONS = "a an at das der die el in la le les the".split()
# Other words that are often capitalised just before a name.
_SENTENCE_STARTERS = (
    "and ask but by for from if my our thanks then this to when with".split()
)

_NAME_LISTS = (
    _GIVEN_NAMES + _SURNAMES + _PUBLIC_NOUNS + _NAME_CUES + _ARTICLES_AND_PREPOSITIONS
)
#: Lowercased words that the labelers base their votes on.
LISTED_WORDS = frozenset(map(str.lower, _NAME_LISTS + _PERSONAL_CUES + _TECHNICAL_CUES))

_TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sra?)\.? "
_INTRODUCTIONS = "(?:Dear|name is) "
_NAME_WORD = r"(?:\p{Lu}')?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_NOT_SENTENCE_STARTER = rf"(?=\p{{Lu}})(?!(?i:{'|'.join(_NAME_CUES + _ARTICLES_AND_PREPOSITIONS + _SENTENCE_STARTERS)}) )"
_AT = r" ?(?:\[at\]|\(at\)) ?"
_DOT = r"(?:\.| ?(?:\[dot\]|\(dot\)) ?| dot )"
_MAIL_START = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"

# Leading UTF-8 bytes of uppercase letters. Also matches some other characters.
_CAPITAL = r"(?:[A-Z]|\xc3[\x80-\x9e]|[\xc4-\xd5\xe1\xe2\xea\xef\xf0])"
#: Byte-level prefilter that matches every text containing a span.
PREFILTER_PATTERN = (
    rf"[0-9]|@|[\[(]at[\])]|{_TITLES}|{_INTRODUCTIONS}|{_CAPITAL}[^\s.,]+ {_CAPITAL}"
)


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_ipv4_address(text: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and _passes_luhn(digits)


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


# The lookbehinds only skip start positions that cannot match, which keeps the search linear on long character runs.
_RULES = {
    "email": (
        regex.compile(rf"{_MAIL_START}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"),
        lambda text: True,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ipv4_address),
    "card": (regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda text: 9 <= len(_extract_digits(text)) <= 15,
    ),
}
RULE_KINDS = tuple(_RULES)


def _compile_with_boundaries(pattern: str) -> regex.Pattern:
    return regex.compile(
        rf"(?<![A-Za-z0-9]|[0-9]\.)(?:{pattern})(?![A-Za-z0-9]|\.[0-9])"
    )


_CANDIDATE_PATTERNS = {
    "email": regex.compile(
        rf"{_MAIL_START}(?:@|{_AT})[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)+"
    ),
    "ip": _compile_with_boundaries(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"),
    "card": _compile_with_boundaries(r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"),
    "phone": _compile_with_boundaries(
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}"
    ),
    "national_id": _compile_with_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "iban": _compile_with_boundaries(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
    ),
    "name": _compile_with_boundaries(
        rf"{_TITLES}{_NAME_WORD}(?: {_NAME_WORD}){{0,2}}|(?={_NAME_WORD} \p{{Lu}}){_NOT_SENTENCE_STARTER}{_NAME_WORD}"
        rf"(?: (?!{_TITLES}){_NAME_WORD}){{1,2}}|(?=\p{{Lu}})(?<={_INTRODUCTIONS}){_NAME_WORD}"
    ),
}
KINDS = tuple(_CANDIDATE_PATTERNS)

_STANDARD_FORMATS = {
    "email": r".+(?:\.|dot\W*)[A-Za-z]{2,}",
    "card": r"[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    "phone": r"[+(].*|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
    "national_id": r"(?!000|666|9)...-(?!00)..-(?!0000)....",
    "name": rf"{_TITLES}.*",
}
_GAZETTEER_PATTERNS = {
    "email": rf"(?i).*\b(?:{'|'.join(_MAIL_PROVIDERS)})\b",
    "card": _CARD_PREFIXES,
    "name": rf".* (?:{'|'.join(_SURNAMES)})$|({'|'.join(_GIVEN_NAMES)}) (?!\1)",
}
# Unix timestamps in milliseconds, microseconds or nanoseconds, for the years 2001 to 2033.
_TIMESTAMP = r"1[0-9]{12}(?:[0-9]{3}){0,2}"


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    text: str
    before: str
    after: str


def find_rule_spans(text: str) -> Iterator[Span]:
    """Yield each rule's leftmost non-overlapping matches that pass validation, ordered by kind, then start offset."""
    for kind, (pattern, is_valid) in _RULES.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def find_candidates(text: str) -> Iterator[Candidate]:
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span()
            before = text[max(start - _CONTEXT_CHARS, 0) : start]
            after = text[end : end + _CONTEXT_CHARS]
            yield Candidate(kind, start, end, match[0], before, after)


def form(candidate: Candidate) -> int:
    """Vote for standard formats and against timestamps and placeholders (``0000 0000 0000 0000``, ``John John``)."""
    words = candidate.text.split()
    digits = _extract_digits(candidate.text)
    standard_format = _STANDARD_FORMATS.get(candidate.kind)
    is_placeholder = (
        len(digits) > 8
        and len(set(digits)) <= 2
        or len(words) > 1
        and len(set(words)) == 1
    )
    if is_placeholder or regex.fullmatch(_TIMESTAMP, candidate.text):
        return -1
    return int(
        bool(standard_format and regex.fullmatch(standard_format, candidate.text))
    )


def checksum(candidate: Candidate) -> int:
    validator = {"card": _is_card, "ip": _is_ipv4_address, "iban": _is_iban}.get(
        candidate.kind
    )
    return 0 if validator is None else 1 if validator(candidate.text) else -1


def gazetteer(candidate: Candidate) -> int:
    if candidate.kind == "name" and not set(candidate.text.split()).isdisjoint(
        _PUBLIC_NOUNS
    ):
        return -1
    if candidate.kind == "ip" and regex.match(
        _NON_PERSONAL_IP_PREFIXES, candidate.text
    ):
        return -1
    pattern = _GAZETTEER_PATTERNS.get(candidate.kind)
    return int(bool(pattern and regex.match(pattern, candidate.text)))


def context(candidate: Candidate) -> int:
    words = regex.findall(r"[\w-]+", candidate.before.lower())
    if candidate.kind == "name":
        negative_cues = set(words[-1:]).intersection(_ARTICLES_AND_PREPOSITIONS)
        positive_cues = set(words[-2:]).intersection(_NAME_CUES)
    else:
        negative_cues = set(words[-2:]).intersection(_TECHNICAL_CUES)
        positive_cues = set(words[-4:]).intersection(_PERSONAL_CUES)
    return -1 if negative_cues else int(bool(positive_cues))


#: Each labeler returns 1 for PII, -1 for non-PII, or 0 to abstain.
LABELERS: tuple[Callable[[Candidate], int], ...] = (form, checksum, gazetteer, context)
