"""Count the byte-level BPE tokens in every prefix of a short string using dynamic programming.

Removing the last token of an encoding gives the encoding of a shorter prefix. So `count[end] = count[start] + 1`, where
`start` is the offset of the prefix's last token, which can be derived from the last tokens of shorter prefixes.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

# Bytes that a byte-level vocabulary maps to themselves. The rest are mapped in order starting at code point 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# The only pre-tokens that split in two when their last letter is removed.
_CONTRACTIONS = ("'re", "'ve", "'ll")

# Fast path: a matching word is a single pre-token, so the pre-tokenizer can be skipped.
_LATIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# Limits the memory used by each task's cache of merge results.
_MAX_CACHE_SIZE = 300_000


@dataclass(repr=False)
class PrefixBpe:
    """A tokenizer's BPE merge table. Token ids 0 to 255 are bytes, and each merge is assigned the next id."""

    merges: dict[tuple[int, int], int]
    lengths: list[int]
    right_parts: list[int | None]
    special_strings: list[str]
    _merged: dict[tuple[int, int], int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> PrefixBpe:
        """Load a `tokenizers` JSON file, which must define a plain byte-level BPE tokenizer such as GPT-2's."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported_options = [
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            config["normalizer"] or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
            *(re.search(r"\s", token["content"]) for token in added_tokens),
        ]
        if any(unsupported_options):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        vocab = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        vocab |= {
            chr(256 + index): byte
            for index, byte in enumerate(
                sorted(set(range(256)) - set(_PRINTABLE_BYTES))
            )
        }
        bpe = cls(
            {},
            [1] * 256,
            [None] * 256,
            sorted((token["content"] for token in added_tokens), key=len, reverse=True),
        )
        for token, merge in enumerate(model["merges"], 256):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in vocab or left not in vocab or right not in vocab:
                raise ValueError(
                    f"{path} does not make each token once, from earlier ones"
                )
            vocab[left + right] = bpe.merges[vocab[left], vocab[right]] = token
            bpe.lengths.append(len(left + right))
            bpe.right_parts.append(vocab[right])
        return bpe

    @cached_property
    def _splitter(self) -> ByteLevel:
        return ByteLevel(add_prefix_space=False)

    def prefix_counts(self, text: str) -> list[int]:
        """Return the token counts of `text[:1]`, `text[:2]` and so on, as if each were encoded independently."""
        counts, remaining = [], text
        while matches := [
            (remaining.find(special), special)
            for special in self.special_strings
            if special in remaining
        ]:
            start, special = min(matches, key=lambda match: match[0])
            # A special token is encoded as ordinary text until its last character, when it becomes a single token.
            ordinary_counts = [
                0,
                *self._ordinary_counts(remaining[: start + len(special) - 1]),
            ]
            base_count = counts[-1] if counts else 0
            counts += [
                base_count + count
                for count in (*ordinary_counts[1:], ordinary_counts[start] + 1)
            ]
            remaining = remaining[start + len(special) :]
        return (
            counts + self._ordinary_counts(remaining, counts[-1])
            if counts
            else self._ordinary_counts(remaining)
        )

    def _ordinary_counts(self, text: str, base_count: int = 0) -> list[int]:
        """Return `base_count` plus the token count of each prefix. Merges never cross pre-token boundaries."""
        if _LATIN_WORD.fullmatch(text):
            return self._piece_counts(text, base_count)
        counts = []
        prev_pre_token = ""
        prev_base_count = base_count
        for _, (start, end) in self._splitter.pre_tokenize_str(text):
            pre_token = text[start:end]
            counts += self._piece_counts(pre_token, base_count)
            next_base_count = counts[-1]
            if pre_token in _CONTRACTIONS:
                counts[start + 1] = base_count + 2
            elif (
                prev_pre_token.isspace()
                and len(self._splitter.pre_tokenize_str(prev_pre_token + pre_token[0]))
                == 1
            ):
                # The last character of a whitespace run is only split off when more text follows it.
                counts[start] = self._piece_counts(
                    prev_pre_token + pre_token[0], prev_base_count
                )[-1]
            prev_pre_token = pre_token
            prev_base_count = base_count
            base_count = next_base_count
        return counts

    def _piece_counts(self, pre_token: str, base_count: int) -> list[int]:
        """Return `base_count` plus the token count up to each character of a single pre-token."""
        data = pre_token.encode()
        lengths = self.lengths
        get_cached_merge = self._merged.get
        last_tokens, counts = [None], [base_count]
        for end, token in enumerate(data, 1):
            start = end - 1
            while (
                start
                and (
                    merged := get_cached_merge((last_tokens[start], token))
                    or self._merge(last_tokens[start], token)
                )
                > 0
            ):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if len(data) == len(pre_token):
            return counts[1:]
        return [
            count
            for count, next_byte in zip(counts[1:], data[1:] + b" ")
            if next_byte & 0xC0 != 0x80
        ]

    def _merge(self, prev_token: int, token: int) -> int:
        """Return the token that a trailing `token` merges into after text ending in `prev_token`, or -1 if none.

        As that text is encoded, its last token starts as a byte and grows through successively longer right parts of
        `prev_token`. The result uses the shortest part whose merge with `token` precedes the merge forming its parent.
        """
        merged = -1
        part = prev_token
        parent = len(self.lengths)
        while part is not None:
            if (candidate := self.merges.get((part, token), parent)) < parent:
                merged = candidate
            part, parent = self.right_parts[part], part
        if len(self._merged) >= _MAX_CACHE_SIZE:
            self._merged.clear()
        self._merged[prev_token, token] = merged
        return merged
