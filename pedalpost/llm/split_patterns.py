"""Compiling a pre-tokeniser's pattern so that it splits texts as the tokenizer libraries do.

The ``regex`` module uses a newer Unicode version than those libraries. It may classify a character
as a letter or digit that they treat as unassigned, which would shift pre-token boundaries.
"""

import functools
import sys

import numpy as np
import regex
from tokenizers import Regex
from tokenizers.normalizers import Replace


def compile_split_pattern(pattern: str) -> regex.Pattern:
    """Compile ``pattern``, narrowing each Unicode class to the characters the libraries match."""
    narrowed = regex.sub(
        r"\\p\{\w+\}", lambda match: _narrow_unicode_class(match[0]), pattern
    )
    return regex.compile(narrowed, regex.VERSION1)


@functools.cache
def _narrow_unicode_class(unicode_class: str) -> str:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "ignore")
    class_chars = "".join(regex.findall(f"{unicode_class}+", all_chars))
    excluded_chars = Replace(Regex(f"{unicode_class}+"), "").normalize_str(class_chars)
    if not excluded_chars:
        return unicode_class
    excluded_codes = np.fromiter(map(ord, excluded_chars), np.int64)
    runs = np.split(excluded_codes, np.flatnonzero(np.diff(excluded_codes) > 1) + 1)
    excluded_ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
    # Test the overall range first, so that most characters skip the individual range checks.
    return f"[{unicode_class}--[[{excluded_chars[0]}-{excluded_chars[-1]}]&&[{excluded_ranges}]]]"
