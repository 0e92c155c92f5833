"""Normalize texts into templates by replacing numbers, units and names with typed placeholders.

"Ann buys 3 kg of rice" and "Omar buys 12 pounds of rice" both become
"<name> buys <number> <unit> of rice". Text is lowercased, punctuation is dropped, and compounds
like "twenty-five", "3 million" or "degrees Celsius" are merged into one token. A multi-word name
like "Mary Ann Lee" or "New Delhi" fills a single slot, with its last word as the value.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from layerwarden.llm import arrays
from layerwarden.llm.tokens import TokenBatch, tokenize

NAME_PLACEHOLDER = "<name>"
_PLACEHOLDERS = ("", "<number>", "<unit>", NAME_PLACEHOLDER)

# English number words.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
MULTIPLIERS = "dozen hundred thousand million billion".split()
NUMBER_WORDS = ["zero", *ONES, *TEENS, *TENS, *MULTIPLIERS]

# Units of length, mass, volume, time, speed, currency, ratio and temperature; "s" plurals match too.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile
    mg g kg milligram gram kilogram ton tonne ounce oz pound lb
    ml l milliliter millilitre liter litre cup pint quart gallon
    second sec minute min hour hr day week month year mph kph
    cent dollar euro penny pence rupee yen yuan percent degree celsius fahrenheit kelvin
""".split()

# The two parts of a compound temperature unit.
DEGREES = "° degree degrees".split()
TEMPERATURE_SCALES = "c celsius f fahrenheit".split()

# Words that commonly start English sentences and questions; not treated as names when capitalized.
SENTENCE_OPENERS = """
    a an the this that these those each every all some any no not there here
    i you he she it we they my your his her its our their
    who whom whose what which when where why how
    and but or so if then because while after before although since
    at by for from in of on to with as
    is are was were do does did has have had can could will would should
    calculate compute determine find given let solve suppose
""".split()


class Window(NamedTuple):
    """Consecutive tokens from ``start``. Each ``slots`` entry is a placeholder plus its value."""

    start: int
    template: str
    slots: list[str]


WINDOW_FIELDS = "start: int, template: string, slots: array<string>"


def _is_in(tokens: pa.Array, words: list[str]) -> np.ndarray:
    return np.array(pc.is_in(tokens, pa.array(words)))


def _matches_regex(tokens: pa.Array, pattern: str) -> np.ndarray:
    return np.array(pc.match_substring_regex(tokens, pattern))


def _slot_types(tokens: pa.Array, lowercased: pa.Array) -> np.ndarray:
    """Return each token's index in ``_PLACEHOLDERS``, or 0 for a literal token."""
    plurals = [f"{word}s" for word in UNIT_WORDS]
    is_number = _matches_regex(tokens, r"^\pN") | _is_in(lowercased, NUMBER_WORDS)
    is_unit = _matches_regex(tokens, r"^[\p{Sc}%°]") | _is_in(
        lowercased, UNIT_WORDS + plurals
    )
    is_name = _matches_regex(tokens, r"^\p{Lu}.*\p{Ll}") & ~_is_in(
        lowercased, SENTENCE_OPENERS
    )
    return np.select([is_number, is_unit, is_name], [1, 2, 3], 0).astype(np.int8)


def _find_compound_tokens(
    tokens: TokenBatch, lowercased: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of token runs to merge into one token. Most have length 1."""
    is_multiplier = _is_in(lowercased, MULTIPLIERS)
    is_number_word = _is_in(lowercased, NUMBER_WORDS)
    merge_rules = (
        (_is_in(lowercased, TENS), _is_in(lowercased, ONES)),
        (is_number_word | _matches_regex(lowercased, r"^\pN"), is_multiplier),
        (is_multiplier, is_number_word),
        (_is_in(lowercased, DEGREES), _is_in(lowercased, TEMPERATURE_SCALES)),
    )
    # Use one bit per merge rule so that all rules are checked in a single pass over the tokens.
    left_bits, right_bits = (
        np.packbits(side, axis=0)[0][tokens.codes] for side in zip(*merge_rules)
    )
    is_start = np.ones(len(tokens.codes), bool)
    is_start[1:] = (left_bits[:-1] & right_bits[1:] == 0) | (
        tokens.texts[:-1] != tokens.texts[1:]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


@dataclass(frozen=True)
class TokenSequence:
    """A batch of texts flattened into one token sequence, with texts starting at ``offsets``.

    For each token, ``codes`` holds its index in ``words``, ``hashes`` its hash, and ``places`` its
    position in its text's verbatim sequence. Only templated sequences have ``slot_types``.
    """

    words: list[str]
    offsets: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    slot_types: np.ndarray | None = None

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return window positions and hashes. Templated windows need a slot and a majority of literals."""
        starts = arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.lengths - width + 1, 0)
        )
        if self.slot_types is not None:
            cumulative_slots = arrays.lengths_to_offsets(self.slot_types > 0)
            slot_counts = cumulative_slots[starts + width] - cumulative_slots[starts]
            starts = starts[(slot_counts > 0) & (2 * slot_counts < width)]
        return starts, arrays.window_hashes(self.hashes, width)[starts]

    def texts_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def window(self, text_index: int, position: int, width: int) -> Window:
        span = slice(position, position + width)
        words = [self.words[code] for code in self.codes[span].tolist()]
        slots = []
        slot_types = () if self.slot_types is None else self.slot_types[span].tolist()
        for index, slot_type in enumerate(slot_types):
            if slot_type:
                slots.append(_PLACEHOLDERS[slot_type] + words[index])
                words[index] = _PLACEHOLDERS[slot_type]
        return Window(position - int(self.offsets[text_index]), " ".join(words), slots)


def build_token_sequences(texts: pa.Array) -> tuple[TokenSequence, TokenSequence]:
    """Return the verbatim and templated token sequences for a batch of texts.

    The verbatim sequence catches duplicates where a case change prevents name detection, and
    passages that would be mostly placeholders.
    """
    tokens = tokenize(texts)
    lowercased = pc.utf8_lower(tokens.distinct)
    starts, lengths = _find_compound_tokens(tokens, lowercased)
    text_indices = tokens.texts[starts]
    codes = tokens.codes[starts]
    words = lowercased.to_pylist()
    slot_types = _slot_types(tokens.distinct, lowercased)[codes]
    for index in np.flatnonzero(lengths > 1):
        part_codes = tokens.codes[starts[index] : starts[index] + lengths[index]]
        codes[index] = len(words)
        words.append("-".join(words[code] for code in part_codes))

    word_hashes, slot_hashes = (
        np.fromiter(map(xxh3_64_intdigest, strings), np.uint64)
        for strings in (words, _PLACEHOLDERS)
    )
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    positions = np.arange(len(codes)) - offsets[text_indices]
    verbatim = TokenSequence(words, offsets, codes, word_hashes[codes], positions)

    is_name = slot_types == _PLACEHOLDERS.index(NAME_PLACEHOLDER)
    keep_indices = np.flatnonzero(
        ~(is_name & np.roll(is_name, -1) & tokens.runs_on[starts])
    )
    offsets = np.searchsorted(keep_indices, offsets)
    codes = codes[keep_indices]
    slot_types = slot_types[keep_indices]
    hashes = np.where(slot_types > 0, slot_hashes[slot_types], word_hashes[codes])
    return verbatim, TokenSequence(
        words, offsets, codes, hashes, positions[keep_indices], slot_types
    )
