"""Candidate PII span extraction and weak-supervision labeling functions.

Each labeler votes 1 (PII), -1 (not PII) or 0 (abstain). Labelers may be noisy:
`personal_data` estimates their reliability from their agreement.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

# Valid matches of these entity types are always reported. The guards on the first two patterns do not affect
# the matches; they only stop the search from restarting at every character of a long word or number.
BASE_PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]++)++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Matches of these entity types are reported only if the classifier accepts them.
LOOSE_PII_PATTERNS = {
    "spelled_email": r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)+",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_id": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
    "local_phone": r"(?<![\w+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": r"\b[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}\b",
    "secret": r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+(?!\w)",
    "name": r"\p{Lu}(?<!\w.)(?!(?<=[DM])(?:r|rs|s)\b)\p{Ll}++(?: \p{Lu}\p{Ll}++)++",
}
ENTITY_TYPES = (*BASE_PII_PATTERNS, *LOOSE_PII_PATTERNS)

# Lowercase gazetteers.
_GIVEN_NAMES = frozenset(
    """ahmed alice ana anna antonio carlos carmen charles claire daniel david elena elizabeth emily emma fatima
    hans james jane javier jean jennifer john jose juan julia karl laura linda lucas luis maria marie mary michael
    mohammed olga paul peter pierre priya richard robert sarah sofia sophie susan thomas wei william yuki""".split()
)
_FAMILY_NAMES = frozenset(
    """ali anderson becker bernard brown chen davis doe dubois fernandez fischer garcia gonzalez hernandez ivanov
    johnson jones khan kim kumar lee lopez martin martinez meyer miller moreau müller nguyen patel perez rodriguez
    rossi sanchez sato schmidt schneider silva singh smith taylor wang weber williams wilson zhang""".split()
)
_STREET_WORDS = frozenset(
    "avenue boulevard calle court drive lane place road rue square straße street way".split()
)
_NON_PERSON_WORDS = frozenset(
    """airport association bank city college commons company corporation county foundation group institute island
    library license museum new public river school software states the university version""".split()
)
_KNOWN_PREFIXES = {
    "card": ("4", "51", "52", "53", "54", "55", "6011", "62"),
    "phone": ("+1", "+33", "+34", "+44", "+49", "+81", "+86", "+91"),
    "secret": ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-"),
}
_SHARED_MAILBOXES = ("admin@", "info@", "no-reply@", "noreply@", "sales@", "support@")
_LOCAL_IP_PREFIXES = ("0.", "10.", "127.", "192.168.", "255.")

# Context keywords that indicate each entity type, and keywords that indicate a false positive.
_CONTEXT_KEYWORDS = {
    kind: frozenset(keywords.split())
    for kinds, keywords in {
        "email spelled_email": "contact email mail reach write",
        "ip": "address client host ip login",
        "card": "card credit debit mastercard visa",
        "phone local_phone": "call cell fax mobile phone tel telephone",
        "iban": "account bank iban transfer",
        "national_id": "security social ssn taxpayer",
        "birth_date": "birth birthday born dob",
        "address": "address deliver lives living moved resides",
        "secret": "apikey bearer key passwd password pwd secret token",
        "name": "dear dr herr madame mr mrs ms name patient regards signed",
    }.items()
    for kind in kinds.split()
}
_NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    "build checksum commit invoice isbn model order part published serial sha256 version".split()
)

_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 3
_COMPILED_PATTERNS = {
    kind: regex.compile(pattern)
    for kind, pattern in (BASE_PII_PATTERNS | LOOSE_PII_PATTERNS).items()
}
# These entity types can only match text containing one of their substrings; all others require a digit.
_PREFILTER_SUBSTRINGS = {
    "email": ("@",),
    "spelled_email": ("at]", "at)"),
    "name": (" ",),
}


class Candidate(NamedTuple):
    """A pattern match with its entity type, code point offsets, and lowercased words and preceding context."""

    kind: str
    start: int
    end: int
    text: str
    words: list[str]
    before: list[str]


def find_candidate_spans(text: str) -> Iterator[Candidate]:
    """Yield the leftmost non-overlapping matches for each entity type, in `ENTITY_TYPES` order."""
    has_digits = any(digit in text for digit in "0123456789")
    for kind, pattern in _COMPILED_PATTERNS.items():
        if (
            any(substring in text for substring in _PREFILTER_SUBSTRINGS[kind])
            if kind in _PREFILTER_SUBSTRINGS
            else has_digits
        ):
            for match in pattern.finditer(text):
                context_words = _words(
                    text[max(match.start() - _CONTEXT_CHARACTERS, 0) : match.start()]
                )[-_CONTEXT_WORDS:]
                yield Candidate(
                    kind, *match.span(), match[0], _words(match[0]), context_words
                )


def votes(candidate: Candidate) -> list[int]:
    """Return the votes of all `LABELERS`, plus a final vote that is -1 if none is positive and 0 otherwise."""
    labeler_votes = [int(labeler(candidate)) for labeler in LABELERS]
    return [*labeler_votes, -int(1 not in labeler_votes)]


def well_formed(candidate: Candidate) -> int:
    """Regex labeler: vote by the entity type's checksum or format validator, or abstain if it has none."""
    validator = _VALIDATORS.get(candidate.kind)
    return 0 if validator is None else 1 if validator(candidate.text) else -1


def monotonous(candidate: Candidate) -> int:
    """Regex labeler: vote against placeholders with few distinct characters, and names or addresses that repeat words."""
    has_repeated_words = candidate.kind in ("name", "address") and len(
        set(candidate.words)
    ) < len(candidate.words)
    return -(has_repeated_words or len(set(filter(str.isalnum, candidate.text))) < 3)


def headline(candidate: Candidate) -> int:
    """Regex labeler: vote against sequences of capitalised words that are too long to be a name."""
    return -(candidate.kind == "name" and len(candidate.words) > 4)


def given_name(candidate: Candidate) -> int:
    """Gazetteer labeler: vote for names with a known given name before the last word."""
    return candidate.kind == "name" and not _GIVEN_NAMES.isdisjoint(
        candidate.words[:-1]
    )


def family_name(candidate: Candidate) -> int:
    """Gazetteer labeler: vote for names that end with a known family name."""
    return candidate.kind == "name" and candidate.words[-1] in _FAMILY_NAMES


def street(candidate: Candidate) -> int:
    """Gazetteer labeler: if the span contains a street keyword, vote for addresses and against names."""
    return {"address": 1, "name": -1}.get(candidate.kind, 0) * (
        not _STREET_WORDS.isdisjoint(candidate.words)
    )


def known_prefix(candidate: Candidate) -> int:
    """Gazetteer labeler: vote for spans with a known card issuer, dialling code or access key prefix."""
    return candidate.text.startswith(_KNOWN_PREFIXES.get(candidate.kind, ()))


def impersonal(candidate: Candidate) -> int:
    """Gazetteer labeler: vote against organisations, places, shared mailboxes and local IP addresses."""
    if candidate.kind == "name":
        return -(not _NON_PERSON_WORDS.isdisjoint(candidate.words))
    return -candidate.text.startswith(
        {"email": _SHARED_MAILBOXES, "ip": _LOCAL_IP_PREFIXES}.get(candidate.kind, ())
    )


def announced(candidate: Candidate) -> int:
    """Context labeler: vote for spans preceded by a context keyword for their entity type."""
    return not _CONTEXT_KEYWORDS[candidate.kind].isdisjoint(candidate.before)


def explained_away(candidate: Candidate) -> int:
    """Context labeler: vote against spans with a negative context keyword in the two preceding words."""
    return -(not _NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(candidate.before[-2:]))


LABELERS: tuple[Callable[[Candidate], int], ...] = (
    well_formed,
    monotonous,
    headline,
    given_name,
    family_name,
    street,
    known_prefix,
    impersonal,
    announced,
    explained_away,
)


def _words(text: str) -> list[str]:
    return regex.findall(r"[^\W_]+", text.lower())


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 16 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_iban(text: str) -> bool:
    rotated = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1


_VALIDATORS: dict[str, Callable[[str], object]] = {
    "email": bool,
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda text: 8 <= len(_extract_digits(text)) <= 15,
    "spelled_email": regex.compile(r"[ .\])][a-z]{2,6}$").search,
    "iban": _is_iban,
    "national_id": regex.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
    "local_phone": lambda text: len(_extract_digits(text)) in (10, 11),
}
