r"""Translate regexes so `\p{L}` and `\p{N}` match the same characters in the JVM and the tokenizer.

A JVM supports the Unicode version it was released with, which is often years behind the
tokenizer's. The missing characters are found by comparing what each one matches, and are added to
the character classes as explicit ranges.
"""

import sys
from functools import cache
from itertools import groupby

import tiktoken
from pyspark.sql import SparkSession

CHARACTER_CLASSES = (r"\p{L}", r"\p{N}")
SURROGATES = range(0xD800, 0xE000)
BLOCK_SIZE = 0x800


def _get_tokenizer_class_members(character_class: str) -> str:
    """Return all characters that the tokenizer matches with the character class.

    An encoding drops text its pattern doesn't match, so a round trip filters by the class.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    filter_encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=ranks, special_tokens={}
    )
    starts = (
        start
        for start in range(0, sys.maxunicode, BLOCK_SIZE)
        if start not in SURROGATES
    )
    blocks = ("".join(map(chr, range(start, start + BLOCK_SIZE))) for start in starts)
    return "".join(
        bytes(filter_encoding.encode_ordinary(block)).decode() for block in blocks
    )


@cache
def _extend_character_class(character_class: str) -> str:
    jvm_pattern = SparkSession.active()._jvm.java.util.regex.Pattern.compile(
        character_class
    )
    missing_chars = jvm_pattern.matcher(
        _get_tokenizer_class_members(character_class)
    ).replaceAll("")
    runs = groupby(enumerate(map(ord, missing_chars)), lambda pair: pair[1] - pair[0])
    spans = ([code_point for _, code_point in run] for _, run in runs)
    ranges = "".join(rf"\x{{{span[0]:x}}}-\x{{{span[-1]:x}}}" for span in spans)
    # Only characters that the JVM considers unassigned are checked against the ranges.
    return rf"[{character_class}[\p{{Cn}}&&[{ranges}]]]" if ranges else character_class


def to_jvm_pattern(pattern: str) -> str:
    """Convert a tokenizer pattern for use with Spark's regular expression functions."""
    for character_class in CHARACTER_CLASSES:
        if character_class in pattern:
            pattern = pattern.replace(
                character_class, _extend_character_class(character_class)
            )
    return f"(?U){pattern}"
