"""Text normalization and pre-tokenization, as configured by a tokenizer file."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import cached_property

import regex

# The built-in pattern that the ByteLevel pre-tokenizer applies when `use_regex` is enabled.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NORMAL_FORMS = ("NFC", "NFD", "NFKC", "NFKD")
# Matches characters outside the blocks that are stable across recent Unicode versions: Latin,
# Greek, Cyrillic, punctuation, symbols, kana, the original CJK ideographs, Hangul and wide forms.
UNSTABLE_UNICODE_PATTERN = re.compile(
    r"[^\u0000-\u052f\u1e00-\u2064\u20a0-\u20bd\u2100-\u27bf"
    r"\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3\uff00-\uffef]"
)


@dataclass(frozen=True)
class WordSplitter:
    """Applies a tokenizer's `normalizers` in order, then extracts the words matching `pattern`."""

    normalizers: tuple[dict, ...]
    pattern: str

    @classmethod
    def of(cls, config: dict) -> WordSplitter:
        """Build a splitter from a parsed tokenizer file. Raise ValueError on unsupported steps."""
        normalizers = _unwrap_sequence(config["normalizer"], "normalizers")
        for step in normalizers:
            is_known_type = step["type"] in (*NORMAL_FORMS, "Lowercase")
            if not is_known_type and not (
                step["type"] == "Replace" and "Regex" in step["pattern"]
            ):
                raise ValueError(f"The normalizer {step['type']} isn't supported")

        match _unwrap_sequence(config["pre_tokenizer"], "pretokenizers"):
            case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
                return cls(normalizers, BYTE_LEVEL_PATTERN)
            case [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]:
                return cls(normalizers, pattern)
        raise ValueError(
            "Only byte-level tokenizers that split by one pattern are supported"
        )

    def words(self, text: str) -> list[str]:
        """Normalize `text` and split it into words. The text must not contain special tokens.

        Python uses different Unicode versions from `tokenizers`, the reference implementation.
        Text on which the two may disagree falls back to that library, which is slower.
        """
        if UNSTABLE_UNICODE_PATTERN.search(text):
            normalizer, splitter = self._library_steps
            return [
                word
                for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))
            ]
        for step in self.normalizers:
            if step["type"] == "Lowercase":
                # `tokenizers` lowercases per character, so bypass Python's final-sigma rule.
                text = text.replace("Σ", "σ").lower()
            elif step["type"] == "Replace":
                text = step["content"].join(regex.split(step["pattern"]["Regex"], text))
            else:
                text = unicodedata.normalize(step["type"], text)
        return regex.findall(self.pattern, text)

    @cached_property
    def _library_steps(self) -> tuple:
        from tokenizers import Regex, normalizers, pre_tokenizers

        steps = [
            (
                normalizers.Replace(Regex(step["pattern"]["Regex"]), step["content"])
                if step["type"] == "Replace"
                else getattr(normalizers, step["type"])()
            )
            for step in self.normalizers
        ]
        splitter = pre_tokenizers.Split(Regex(self.pattern), "removed", invert=True)
        return normalizers.Sequence(steps), splitter


def _unwrap_sequence(section: dict | None, steps_key: str) -> tuple[dict, ...]:
    if section is None:
        return ()
    return tuple(section[steps_key]) if section["type"] == "Sequence" else (section,)
