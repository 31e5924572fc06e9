"""PII candidate extraction and noisy labeling functions for weak supervision.

Each labeling function returns `YES`, `NO` or `ABSTAIN`. None needs to be highly accurate: the
label model estimates their accuracies from how often they agree.
"""

import re
from collections.abc import Collection, Iterator
from typing import NamedTuple

from claimscope.llm.pii_patterns import (
    Span,
    has_digit,
    is_card_number,
    is_ip_address,
    is_phone_number,
)

YES, ABSTAIN, NO = 1, 0, -1

# Gazetteers: common given and family names, institution and place terms, street suffixes,
# email providers, card issuer prefixes, IBAN country codes, and API key prefixes.
GIVEN_NAMES = (
    """alice ana anna antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emma fatima francisco hans isabel james jane jean jennifer john jose joseph juan julia
    jürgen karen klaus laura linda lucia luis manuel maria marie mary michael michel mohammed monika
    nathalie olivia patricia paul peter philippe pierre richard robert sabine sarah sophie stefan
    susan thomas ursula wei william wolfgang""".split()
)
FAMILY_NAMES = (
    """becker bernard brown chen davis dubois durand fernandez fischer garcia gonzalez
    johnson jones khan kim lopez martin martinez meyer miller moreau müller nguyen otieno patel
    rodriguez sanchez schmidt schneider singh smith taylor wagner wang weber williams
    wilson""".split()
)
INSTITUTION_WORDS = (
    """agency association avenue bank city college commons company corporation
    department foundation general hospital institute license limited national new public road
    saint school software states street united university""".split()
)
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road st street way".split()
)
MAIL_HOSTS = "aol gmail gmx hotmail icloud mail outlook proton web yahoo".split()
ROLE_MAILBOXES = "admin help info noreply postmaster sales support webmaster".split()
CARD_ISSUER_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)
IBAN_COUNTRIES = tuple("AT BE CH DE DK ES FR GB IE IT NL PL PT SE".split())
KEY_PREFIXES = ("AIza", "AKIA", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")
NON_PUBLIC_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.")
PLACEHOLDERS = (
    "changeme dummy example password placeholder redacted sample xxxxxxxx your".split()
)

# Keywords preceding a span: positive evidence per PII type, then negative evidence for all types.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write".split(),
    "ip": "address client host ip login server".split(),
    "card": "amex card carte credit debit karte mastercard tarjeta visa".split(),
    "phone": "call cell fax mobile phone tel telefon teléfono téléphone".split(),
    "iban": "account compte cuenta iban konto transfer".split(),
    "national_id": "identity security social ssn taxpayer".split(),
    "secret": "apikey bearer key passwd password pwd secret token".split(),
    "address": "address deliver lives living resides ship".split(),
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed".split(),
}
NEGATIVE_CONTEXT_KEYWORDS = (
    """build chapter invoice isbn item order part release section serial sku
    version""".split()
)

# High-recall patterns for candidate extraction. The last matched group, if any, is the span.
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_CAPITALISED_WORD_PATTERN = r"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{1,20}\b"
_EMAIL_PATTERN = re.compile(rf"(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)+")
_NAME_PATTERN = re.compile(
    rf"{_CAPITALISED_WORD_PATTERN}(?= ({_CAPITALISED_WORD_PATTERN}))"
)
_SECRET_PATTERN = re.compile(
    r"[=:] ?[\"']?([\w+/-]{8,}+)(?![\w@]|\.\w)|"
    + "|".join(rf"{prefix}(?<!\w{prefix})[\w-]{{12,}}" for prefix in KEY_PREFIXES)
)
_NUMERIC_PATTERNS = {
    "ip": re.compile(r"[0-9](?<![\w.].)[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?!\.?\w)"),
    "card": re.compile(
        r"[0-9](?<!\w.)(?:[0-9]{12,18}|[0-9]{3}(?:[ .-][0-9]{4,6}){2,3})\b"
    ),
    "phone": re.compile(
        r"[+(0-9](?<![\w+(.-].)[0-9]{1,4}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){1,5}(?!\w)"
    ),
    "iban": re.compile(
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "national_id": re.compile(
        r"[0-9](?<![\w-].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"
    ),
    "address": re.compile(
        rf"[0-9](?<![\w.-].)[0-9]{{0,4}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"
    ),
}

# The standard format of each PII type.
_STRICT_PATTERNS = {
    "email": re.compile(r".{3,250}\W[A-Za-z]{2,6}"),
    "ip": re.compile(r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}"),
    "card": re.compile(
        r"[0-9]{4}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    ),
    "phone": re.compile(r"\+.*|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9 /]{9,}"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}[0-9 ]{7,}"),
    "national_id": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "secret": re.compile(r"(?=.*[0-9])(?=.*[A-Za-z]).{12,}"),
    "address": re.compile(r"[1-9][0-9]{0,3}(?: \w+){2,3}"),
}

_CONTEXT_CHARACTERS = 40


class Candidate(NamedTuple):
    """A candidate span with its text, its lowercased words, and up to three preceding words."""

    span: Span
    value: str
    words: list[str]
    before: list[str]


def candidates(text: str) -> Iterator[Candidate]:
    """Yield all PII candidates in `text`."""
    spans = [
        Span("name", match.start(), match.end(1))
        for match in _NAME_PATTERN.finditer(text)
    ]
    patterns = dict(_NUMERIC_PATTERNS) if has_digit(text) else {}
    patterns["secret"] = _SECRET_PATTERN
    if "@" in text or "[at]" in text or "(at)" in text:
        patterns["email"] = _EMAIL_PATTERN
    for pii_type, pattern in patterns.items():
        spans += [
            Span(pii_type, *match.span(match.lastindex or 0))
            for match in pattern.finditer(text)
        ]
    for span in spans:
        value = text[span.start : span.end]
        context = text[max(0, span.start - _CONTEXT_CHARACTERS) : span.start]
        yield Candidate(
            span,
            value,
            _extract_words(value),
            _extract_words(context.rpartition("\n")[2])[-3:],
        )


def strict_form(candidate: Candidate) -> int:
    """Regex: vote on whether the value matches the standard format of its PII type."""
    pattern = _STRICT_PATTERNS.get(candidate.span.kind)
    return (
        ABSTAIN
        if pattern is None
        else YES if pattern.fullmatch(candidate.value) else NO
    )


def valid_content(candidate: Candidate) -> int:
    """Validation: vote on whether the value passes its type's range and checksum checks."""
    validator = {
        "ip": is_ip_address,
        "card": is_card_number,
        "phone": is_phone_number,
        "iban": _passes_mod_97,
        "national_id": lambda value: not re.match(r"000|666|9|....00|.*0000$", value),
    }.get(candidate.span.kind)
    return ABSTAIN if validator is None else YES if validator(candidate.value) else NO


def lookalike(candidate: Candidate) -> int:
    """Regex: vote NO on dates, version numbers, one- or two-character filler and repeated words."""
    pii_type = candidate.span.kind
    value = candidate.value
    is_date_or_version = pii_type == "phone" and (
        _starts_with_date(value) or value.count(".") > 2
    )
    is_repeated_word = pii_type == "name" and len(set(candidate.words)) == 1
    is_filler = len(set(re.sub(r"\W", "", value))) <= 2
    return NO if is_date_or_version or is_repeated_word or is_filler else ABSTAIN


def known_part(candidate: Candidate) -> int:
    """Gazetteer: vote on whether the value has a known prefix or word for its PII type."""
    value, words = candidate.value, candidate.words
    match candidate.span.kind:
        case "name":
            return YES if _any_in(words[:1], GIVEN_NAMES) else NO
        case "address":
            return YES if _any_in(words[1:], STREET_WORDS) else NO
        case "card":
            return YES if value.startswith(CARD_ISSUER_PREFIXES) else NO
        case "iban":
            return YES if value.startswith(IBAN_COUNTRIES) else NO
        case "email":
            return YES if _any_in(words[1:], MAIL_HOSTS) else ABSTAIN
        case "secret":
            return YES if value.startswith(KEY_PREFIXES) else ABSTAIN
    return ABSTAIN


def family_name(candidate: Candidate) -> int:
    """Gazetteer: vote YES on names and email addresses that contain a known family name."""
    has_family_name = candidate.span.kind in ("name", "email") and _any_in(
        candidate.words, FAMILY_NAMES
    )
    return YES if has_family_name else ABSTAIN


def impersonal(candidate: Candidate) -> int:
    """Gazetteer: vote NO on institutions, role mailboxes, placeholders and non-public IPs."""
    pii_type = candidate.span.kind
    non_pii_words = {
        "name": INSTITUTION_WORDS,
        "email": ROLE_MAILBOXES,
        "secret": PLACEHOLDERS,
    }
    is_non_public_ip = pii_type == "ip" and candidate.value.startswith(
        NON_PUBLIC_IP_PREFIXES
    )
    return (
        NO
        if is_non_public_ip or _any_in(candidate.words, non_pii_words.get(pii_type, ()))
        else ABSTAIN
    )


def cue_before(candidate: Candidate) -> int:
    """Context: vote YES after a keyword for the type, else NO on secrets with no known prefix."""
    if _any_in(candidate.before, CONTEXT_KEYWORDS[candidate.span.kind]):
        return YES
    lacks_key_prefix = (
        candidate.span.kind == "secret" and not candidate.value.startswith(KEY_PREFIXES)
    )
    return NO if lacks_key_prefix else ABSTAIN


def counter_cue_before(candidate: Candidate) -> int:
    """Context: vote NO after a keyword for a non-personal identifier, such as "invoice"."""
    return NO if _any_in(candidate.before[-2:], NEGATIVE_CONTEXT_KEYWORDS) else ABSTAIN


LABELING_FUNCTIONS = (
    strict_form,
    valid_content,
    lookalike,
    known_part,
    family_name,
    impersonal,
    cue_before,
    counter_cue_before,
)


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _any_in(words: Collection[str], keywords: Collection[str]) -> bool:
    return any(word in keywords for word in words)


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _starts_with_date(value: str) -> bool:
    year = "(?:19|20)[0-9]{2}"
    day_or_month = "[0-3]?[0-9]"
    date_formats = (year, day_or_month, day_or_month), (
        day_or_month,
        day_or_month,
        year,
    )
    return any(re.match("[./-]".join(parts) + r"\b", value) for parts in date_formats)
