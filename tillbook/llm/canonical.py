"""Licence text canonicalization and fingerprinting for lookups.

Canonicalization removes differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, comment markers, list numbering, copyright notices and spelling variants.
"""

import re
from hashlib import sha256
from typing import NamedTuple

PREFIX_LENGTH = 12

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# A copyright notice ends at the end of its line, or before a sentence with one of these prefixes.
LICENCE_TERMS_PREFIXES = (
    "available",
    "distributed",
    "licens",
    "permission",
    "redistribution",
    "released",
    "spdx",
    "this ",
    "use of",
)

_NOTICE_START = r"copyright[ :]*(?:\(c\)|©|\d{4}|[<\[{])|\(c\) ?\d{4}|©"
_NOTICE_END = rf"[.;] (?={'|'.join(LICENCE_TERMS_PREFIXES)})|$"
_RIGHTS_RESERVED = r"\n[^\w\n]*all rights reserved"
COPYRIGHT_NOTICE = re.compile(
    rf"(?m)\n[^\w\n©(]*+(?:{_NOTICE_START}).*?(?:{_NOTICE_END})(?:{_RIGHTS_RESERVED})?"
)
COPYRIGHT_OWNER = re.compile(r"(copyright\W++)owner")
LIST_NUMBER = re.compile(r"\s(?<!version\s)\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)](?=\s)")
NON_ALPHANUMERIC = re.compile(r"[^\w\n]+")


class Fingerprint(NamedTuple):
    """The prefix, character count and SHA-256 digest of a canonical text."""

    opening: str
    length: int
    digest: str

    @classmethod
    def of(cls, canonical_text: str) -> "Fingerprint":
        digest = sha256(canonical_text.encode()).hexdigest()
        return cls(canonical_text[:PREFIX_LENGTH], len(canonical_text), digest)


def canonicalize_lines(text: str | None) -> list[str]:
    """Return normalized alphanumeric lines which, concatenated, form the canonical text."""
    lines = (
        " ".join(line.split()).lstrip("#*/;%!|- ") for line in (text or "").splitlines()
    )
    text = "\n".join(["", *lines, ""]).lower().replace("&", "and")
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, standard)
    text = COPYRIGHT_OWNER.sub(r"\1holder", COPYRIGHT_NOTICE.sub("\n", text))
    text = LIST_NUMBER.sub(lambda match: match[0][0], text)
    return NON_ALPHANUMERIC.sub("", text.replace(" ", "").replace("_", "")).split()


def compute_fingerprint(text: str | None) -> Fingerprint:
    return Fingerprint.of("".join(canonicalize_lines(text)))
