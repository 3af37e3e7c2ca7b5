"""Candidate span extraction for personal data (PII), and the weak labelers that vote on each candidate.

The patterns favour recall. A labeler votes 1 (PII), -1 (not PII) or 0 (abstain), and none needs to be reliable on
its own. Every pattern runs in linear time because it is either anchored at the start of a run or bounded in length.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from flintwork.llm.stop_words import STOP_WORDS

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "birthdate", "address", "name")
CONTEXT_CHARS = 48
CUE_WORDS = 4


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in English, German, French and Spanish.
GIVEN_NAMES = _word_set(
    "alice ana andrea andreas andrew anna anne antonio barbara bob camille carlos carmen charles christine claire "
    "daniel david elena elizabeth emily emma francisco françois george hans isabel jacques james jane javier jean "
    "jennifer jessica john jose josé joseph juan julia jürgen karen klaus laura linda lisa lucas luis manuel maria "
    "maría marie mark mary matthew michael michel miguel monika nathalie nicolas olivia patricia paul pedro peter "
    "philippe pierre richard robert sabine sarah sofia sophie stefan susan thomas ursula william wolfgang"
)
FAMILY_NAMES = _word_set(
    "anderson becker bernard brown clark davis doe dubois durand fernández fischer garcia garcía gómez gonzález "
    "harris hernández hoffmann jackson johnson jones laurent lee lefebvre leroy lewis lopez lópez martin martínez "
    "meyer miller moore moreau müller pérez robinson rodríguez sánchez schmidt schneider schulz smith taylor "
    "thompson wagner walker weber williams wilson"
)
# Words indicating that a capitalised phrase is a location, an organisation or a date.
NON_PERSON_WORDS = _word_set(
    "avenue bank city college company corporation county foundation general group inc institute island lake license "
    "ltd national new north public river road saint san school south states street united university version"
)
STREET_TYPES = _word_set(
    "ave avenue blvd boulevard court ct dr drive lane ln place rd road square st street terrace way"
)
EMAIL_TLDS = _word_set(
    "at be ca ch co com de edu es eu fr gov info io it mx net nl org uk us"
)
IBAN_COUNTRIES = _word_set("at be ch cz de dk es fi fr gb gr ie it lu nl no pl pt se")
CARD_ISSUERS = re.compile("4|5[1-5]|2[2-7]|3[47]|6011|65")
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Dear",
    "Herr",
    "Frau",
    "Mme",
    "Monsieur",
    "Madame",
    "Sr",
    "Sra",
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    "email": _word_set("contact correo courriel email mail reach write"),
    "ip": _word_set("address client host ip ipv6 login server"),
    "card": _word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _word_set(
        "call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
    ),
    "ssn": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account bank compte cuenta iban konto transfer"),
    "birthdate": _word_set(
        "birth birthday born dob geboren nacida nacido nacimiento naissance né née"
    ),
    "address": _word_set(
        "address adresse deliver dirección live lives living resides ship"
    ),
    "name": _word_set("called contact heiße llamo name named nom nombre patient signed")
    | {t.lower() for t in TITLES},
}
NEGATIVE_CUES = _word_set(
    "build doi invoice isbn item model order part published release serial sku tracking version"
)

BASE_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
EMAIL_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*")
LENIENT_EMAIL_DOMAIN = re.compile(
    r"(?:@|[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++"
)
LENIENT_EMAIL_LOCAL_PART = re.compile(r" ?[\w.%+-]+|")

_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_SMALL = "[a-zß-öø-ÿ]{1,30}+"
_NOT_A_TITLE = "".join(rf"(?<!\b{title})" for title in (*TITLES, "Contact", "Call"))
NAME_PATTERN = re.compile(
    rf"{_CAPITAL}(?<!\w.){_SMALL}{_NOT_A_TITLE}(?: {_CAPITAL}\.)?(?:[ -]{_CAPITAL}{_SMALL}){{1,2}}\b"
)
DIGIT_PATTERN = re.compile("[0-9]")
NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){3,7}[0-9a-fA-F]{1,4}(?![\w:])"),
    "card": re.compile(
        r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b"
    ),
    "phone": re.compile(
        r"(?<![\w.-])(?:(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|0[0-9]{1,4}(?:[ /-][0-9]{2,8}){1,4})\b"
    ),
    "ssn": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"),
    "birthdate": re.compile(
        r"\b(?:(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./]){2}(?:19|20)[0-9]{2})\b"
    ),
    "address": re.compile(rf"\b[0-9]{{1,5}}(?: {_CAPITAL}{_SMALL}){{2,4}}\b"),
}
# The standard format of each kind, which is stricter than its candidate pattern.
STANDARD_FORMATS = {
    "email": re.compile(r"\w.*[^\W\d]{2}"),
    "ip": re.compile(r"[0-9]{1,3}(\.[0-9]{1,3}){3}|[0-9a-fA-F]{4}:.*"),
    "card": re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "phone": re.compile(
        r"\+.*|(\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}|0[1-9]( [0-9]{2}){4}"
    ),
    "ssn": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
}
WORD_PATTERN = re.compile(r"[^\W_]+")


class Candidate(NamedTuple):
    """A candidate span with the inputs for the labelers, including its ``words`` and the surrounding context words."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    words: list[str]
    words_before: list[str]
    words_after: list[str]
    opens_sentence: bool
    near_base_span: bool


def candidates(text: str) -> Iterator[Candidate]:
    """Yield the base spans, which always count as PII, then every other candidate that they do not fully cover."""
    has_digits = DIGIT_PATTERN.search(text) is not None
    base_spans = [
        ("email", *span)
        for span in _find_email_spans(text, EMAIL_DOMAIN, EMAIL_LOCAL_PART)
    ]
    candidate_spans = [
        ("email", *span)
        for span in _find_email_spans(
            text, LENIENT_EMAIL_DOMAIN, LENIENT_EMAIL_LOCAL_PART
        )
    ]
    candidate_spans += [
        ("name", *match.span()) for match in NAME_PATTERN.finditer(text)
    ]
    if has_digits:
        for kind, pattern in BASE_PATTERNS.items():
            base_spans += [
                (kind, *match.span())
                for match in pattern.finditer(text)
                if VALIDATORS[kind](match[0])
            ]
        for kind, pattern in NUMBER_PATTERNS.items():
            candidate_spans += [
                (kind, *match.span()) for match in pattern.finditer(text)
            ]

    base_mask = bytearray(len(text))
    for _, start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    candidate_spans = [
        (kind, start, end)
        for kind, start, end in candidate_spans
        if 0 in base_mask[start:end]
    ]
    for is_base, spans in ((True, base_spans), (False, candidate_spans)):
        for kind, start, end in spans:
            before, after = slice(max(start - CONTEXT_CHARS, 0), start), slice(
                end, end + CONTEXT_CHARS
            )
            value = text[start:end]
            words = [
                WORD_PATTERN.findall(part.lower())
                for part in (value, text[before], text[after])
            ]
            opens_sentence = text[before].rstrip(" ")[-1:] in ".!?\n"
            near_base_span = 1 in base_mask[before] + base_mask[after]
            yield Candidate(
                kind, start, end, is_base, value, *words, opens_sentence, near_base_span
            )


def _find_email_spans(
    text: str, domain_pattern: re.Pattern, local_part_pattern: re.Pattern
) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email spans. Local parts are matched backwards from the domain to avoid rescans."""
    scan_start = 0
    for match in domain_pattern.finditer(text):
        reversed_local_part = local_part_pattern.match(
            text[scan_start : match.start()][::-1]
        )[0]
        if reversed_local_part and not (
            reversed_local_part[0] == " " and match[0][0] == "@"
        ):
            yield match.start() - len(reversed_local_part), match.end()
            scan_start = match.end()
        else:
            scan_start = match.start()


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in DIGIT_PATTERN.findall(value)]


def _is_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    return all(
        len(octet := part.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for part in value.split(".")
    )


def _is_card(value: str) -> bool:
    """Return whether ``value`` has a valid card number length and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


VALIDATORS: dict[str, Callable[[str], bool]] = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "iban": _is_iban,
}


def regex_usual_format(span: Candidate) -> int:
    return int(
        span.kind in STANDARD_FORMATS
        and STANDARD_FORMATS[span.kind].fullmatch(span.value) is not None
    )


def regex_valid_number(span: Candidate) -> int:
    return 2 * VALIDATORS[span.kind](span.value) - 1 if span.kind in VALIDATORS else 0


def regex_filler(span: Candidate) -> int:
    """Vote against placeholder values that repeat a single word or digit."""
    parts = (
        span.words
        if span.kind in ("name", "address", "email")
        else DIGIT_PATTERN.findall(span.value)
    )
    return -(
        len(set(parts)) == 1 or (span.kind == "name" and len(set(parts)) < len(parts))
    )


def gazetteer_beginning(span: Candidate) -> int:
    if span.kind == "name":
        return int(span.words[0] in GIVEN_NAMES)
    if span.kind == "card":
        return int(CARD_ISSUERS.match(span.value) is not None)
    return int(span.kind == "iban" and span.value[:2].lower() in IBAN_COUNTRIES)


def gazetteer_ending(span: Candidate) -> int:
    if span.kind == "name":
        return int(span.words[-1] in FAMILY_NAMES)
    suffixes = {"address": STREET_TYPES, "email": EMAIL_TLDS}.get(span.kind)
    return (
        0 if suffixes is None else 1 if suffixes.intersection(span.words[-1:]) else -1
    )


def gazetteer_ordinary_words(span: Candidate) -> int:
    return -(
        span.kind == "name"
        and any(word in STOP_WORDS or word in NON_PERSON_WORDS for word in span.words)
    )


def context_cue(span: Candidate) -> int:
    return int(not CUES[span.kind].isdisjoint(span.words_before[-CUE_WORDS:]))


def context_counter_cue(span: Candidate) -> int:
    return -(not NEGATIVE_CUES.isdisjoint(span.words_before[-2:]))


def context_contact_details(span: Candidate) -> int:
    """Vote for candidates near a base span, since PII tends to co-occur."""
    return int(span.near_base_span)


def context_sentence_start(span: Candidate) -> int:
    """There a capital letter says nothing, unless something else speaks for a name."""
    return -(
        span.kind == "name"
        and span.opens_sentence
        and not context_cue(span)
        and not gazetteer_beginning(span)
    )


LABELERS = (
    regex_usual_format,
    regex_valid_number,
    regex_filler,
    gazetteer_beginning,
    gazetteer_ending,
    gazetteer_ordinary_words,
    context_cue,
    context_counter_cue,
    context_contact_details,
    context_sentence_start,
)
