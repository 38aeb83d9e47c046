"""Statistical tests of whether a string was sampled uniformly at random from an encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Maps each encoding to the character classes that make up its alphabet, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}

# Maps encoding -> character -> (index in the alphabet, character class).
_SYMBOL_TABLES = {
    name: {
        character: ("".join(classes).index(character), members)
        for members in classes
        for character in members
    }
    for name, classes in ENCODINGS.items()
}


def _common_letters(alphabet: str) -> set[str]:
    """Return which of the ten most frequent letters in European languages are in `alphabet`, matching its case."""
    letters = "etaoinsrld"
    return set(letters).intersection(alphabet) or set(letters.upper()).intersection(
        alphabet
    )


def infer_encoding(candidate: str) -> str | None:
    """Return the encoding with the smallest alphabet that matches `candidate`, or None if there is no match.

    Single-case encodings match only if the string contains both letters and digits. A plain word or number is therefore
    classified as base62, under which it is far from uniform.
    """
    chars = set(candidate)
    for name, classes in ENCODINGS.items():
        if chars <= _SYMBOL_TABLES[name].keys() and (
            len(classes) > 2 or all(chars.intersection(cls) for cls in classes)
        ):
            return name
    return None


def chi_squared_sf(statistic: float, dof: int) -> float:
    """Return the chi-squared survival function, P(X > `statistic`), for `dof` degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (i + dof % 2 / 2 for i in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, series + dof % 2 * math.erfc(math.sqrt(half)))


def uniformity_test(values: list[int], alphabet_size: int) -> float:
    """Return the p-value of a chi-squared uniformity test. Adjacent symbols are binned together for short strings."""
    n_bins = min(alphabet_size, max(2, len(values) // 4))
    observed = Counter(value * n_bins // alphabet_size for value in values)
    widths = Counter(value * n_bins // alphabet_size for value in range(alphabet_size))
    statistic = sum(
        observed[i] ** 2 * alphabet_size / (width * len(values))
        for i, width in widths.items()
    ) - len(values)
    return chi_squared_sf(statistic, n_bins - 1)


def letter_frequency_test(candidate: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared uniformity test with two bins: common letters and all other characters.

    This catches identifiers like `DecisionTreeModel`, which look uniform when adjacent symbols are binned together.
    """
    common = _common_letters(alphabet)
    p_common = len(common) / len(alphabet)
    n = len(candidate)
    deviation = sum(character in common for character in candidate) - n * p_common
    return chi_squared_sf(deviation**2 / (n * p_common * (1 - p_common)), 1)


def runs_test(char_classes: list[str], class_probs: list[float]) -> float:
    """Return the p-value of a two-sided runs test on character classes, given each class's fraction of the alphabet."""
    p_pair, p_triple = (sum(prob**length for prob in class_probs) for length in (2, 3))
    n_pairs = len(char_classes) - 1
    variance = n_pairs * p_pair * (1 - p_pair) + 2 * (n_pairs - 1) * (
        p_triple - p_pair**2
    )
    deviation = abs(
        sum(left != right for left, right in pairwise(char_classes))
        - n_pairs * (1 - p_pair)
    )
    return chi_squared_sf(max(0.0, deviation - 0.5) ** 2 / variance, 1)


def serial_correlation_test(values: list[int], alphabet_size: int) -> float:
    """Return the p-value of a two-sided test for lag-1 autocorrelation between symbols."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size**2 - 1) / 12
    total = (
        sum((left - mean) * (right - mean) for left, right in pairwise(values))
        / variance
    )
    return chi_squared_sf(total**2 / (len(values) - 1), 1)


def randomness_p_value(candidate: str, encoding: str) -> float:
    """Combine the four tests with Fisher's method. The p-value is roughly uniform for random strings, else near 0."""
    size = len(_SYMBOL_TABLES[encoding])
    values, classes = map(
        list, zip(*(_SYMBOL_TABLES[encoding][character] for character in candidate))
    )
    class_probs = [len(members) / size for members in ENCODINGS[encoding]]
    p_values = (
        uniformity_test(values, size),
        runs_test(classes, class_probs),
        serial_correlation_test(values, size),
    )
    p_values += (letter_frequency_test(candidate, "".join(ENCODINGS[encoding])),)
    return chi_squared_sf(
        -2 * sum(math.log(max(p_value, 1e-300)) for p_value in p_values),
        2 * len(p_values),
    )
