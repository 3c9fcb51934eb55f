"""Dense text features for toxicity classification."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from serieslake.llm.arrays import representative_indices, parent_indices
from serieslake.llm.texts import NON_ASCII, Texts, Words, byte_class

# English seed words. Lexicons for the languages in a corpus are learned from its labels.
INSULTS = (
    "asshole bastard bitch clown creep cretin disgusting dumb fool freak garbage idiot imbecile "
    "jerk loser moron pathetic scum stupid trash ugly useless vermin worthless"
).split()
THREATS = "beat destroy die hate hurt kill murder punch shoot stab".split()
# Second-person pronouns and possessives in English, French, German, Spanish and Portuguese.
SECOND_PERSON = (
    "you your yours yourself u ur tu toi vous votre du dich dir dein deine euch "
    "tú usted ustedes você vocês"
).split()

# Leetspeak digits and symbols, and the letters they replace.
_STAND_INS, _MEANT = b"013457@$", b"oieastas"
_DEOBFUSCATION_TABLE = bytes.maketrans(_STAND_INS, _MEANT)
_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits + "@$*").encode() + NON_ASCII
)
_OBFUSCATION_CHARS = byte_class(_STAND_INS + b"*")
_LETTERS = byte_class(string.ascii_letters.encode())
_CAPITALS = byte_class(string.ascii_uppercase.encode())
_PUNCTUATION = byte_class(string.punctuation.encode())
_EMPHASIS_MARKS = byte_class(b"!?")

STEM_BYTES = range(4, 11)
WHOLE_WORD = 0
_PROXIMITY_WINDOW_WORDS = 5


class Vocabulary:
    """The words in a chunk of texts, lowercased and with leetspeak normalized to letters."""

    def __init__(self, texts: Texts):
        words = Texts(
            texts.raw.lower().translate(_DEOBFUSCATION_TABLE), texts.bounds
        ).words(_WORD_BYTES)
        self.words = words
        self.owner = parent_indices(words.counts)
        self.names, self._hashes = pd.factorize(words.hashes())
        unique_idx = representative_indices(self.names)
        self._distinct = replace(
            words, starts=words.starts[unique_idx], stops=words.stops[unique_idx]
        )

    def __len__(self) -> int:
        return len(self._hashes)

    def keys(self, stem_bytes: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of words at least ``stem_bytes`` long and the hashes of their stems."""
        if stem_bytes == WHOLE_WORD:
            return np.arange(len(self)), self._hashes.view(np.int64)
        word_ids = np.flatnonzero(
            self._distinct.stops - self._distinct.starts >= stem_bytes
        )
        starts = self._distinct.starts[word_ids]
        stems = replace(self._distinct, starts=starts, stops=starts + stem_bytes)
        return word_ids, stems.hashes().view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """A set of hashed terms. Whole words match exactly, and stems match by prefix."""

    stem_bytes: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Lexicon":
        """Build a lexicon that matches whole words."""
        keys = Vocabulary(Texts.of(pa.array(words, pa.string()))).keys(WHOLE_WORD)[1]
        return cls(np.full(len(keys), WHOLE_WORD), keys)

    def find(self, vocabulary: Vocabulary) -> np.ndarray:
        """Return the positions of the words that match a lexicon entry."""
        matches = np.zeros(len(vocabulary), bool)
        for stem_bytes in np.unique(self.stem_bytes).tolist():
            word_ids, keys = vocabulary.keys(stem_bytes)
            matches[
                word_ids[pd.Index(keys).isin(self.keys[self.stem_bytes == stem_bytes])]
            ] = True
        return np.flatnonzero(matches[vocabulary.names])


def dense_features(texts: Texts, lexicons: Sequence[Lexicon]) -> np.ndarray:
    """Build a feature matrix with one row of counts and rates per text; empty texts are all 0."""
    vocabulary = Vocabulary(texts)
    is_obfuscated = _flag_obfuscated_words(texts, vocabulary.words)
    return np.column_stack(
        [
            *_style_features(texts),
            *_lexical_features(vocabulary, is_obfuscated, lexicons),
        ]
    )


def _style_features(texts: Texts) -> Iterator[np.ndarray]:
    """Yield per-byte rates of uppercase, punctuation and ``!?``, singly and in adjacent pairs."""
    n_bytes = np.maximum(np.diff(texts.bounds), 1)
    for char_class in (_CAPITALS, _PUNCTUATION, _EMPHASIS_MARKS):
        positions = np.flatnonzero(texts.marks(char_class))
        pair_positions = np.setdiff1d(
            positions[1:][np.diff(positions) == 1], texts.bounds
        )
        for matches in (positions, pair_positions):
            yield np.diff(np.searchsorted(matches, texts.bounds)) / n_bytes


def _flag_obfuscated_words(texts: Texts, words: Words) -> np.ndarray:
    """Flag words that have a leetspeak character or an asterisk adjacent to a letter."""
    positions = np.flatnonzero(texts.marks(_OBFUSCATION_CHARS))
    word_idx = np.searchsorted(words.starts, positions, "right") - 1
    is_letter = np.append(texts.marks(_LETTERS), False)
    after_letter = is_letter[positions - 1] & (positions > words.starts[word_idx])
    before_letter = is_letter[positions + 1] & (positions + 1 < words.stops[word_idx])
    return (
        np.bincount(word_idx[after_letter | before_letter], minlength=len(words.starts))
        > 0
    )


def _lexical_features(
    vocabulary: Vocabulary, is_obfuscated: np.ndarray, lexicons: Sequence[Lexicon]
) -> Iterator[np.ndarray]:
    """Yield word count, obfuscation and second-person rates, then match statistics per lexicon."""
    text_idx = vocabulary.owner
    n_words = vocabulary.words.counts

    def count(positions: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx[positions], minlength=len(n_words))

    def density(positions: np.ndarray) -> np.ndarray:
        return count(positions) / np.maximum(n_words, 1)

    # Pad the word positions between texts so that proximity windows never cross a text boundary.
    padded_pos = np.arange(len(text_idx)) + (_PROXIMITY_WINDOW_WORDS + 1) * text_idx
    pronoun_hits = Lexicon.of(SECOND_PERSON).find(vocabulary)
    yield from (n_words, density(np.flatnonzero(is_obfuscated)), density(pronoun_hits))
    for lexicon in lexicons:
        hits = lexicon.find(vocabulary)
        distinct_hits = hits[
            ~pd.Index(text_idx[hits] << 32 | vocabulary.names[hits]).duplicated()
        ]
        window_bounds = np.searchsorted(
            padded_pos[pronoun_hits],
            [
                padded_pos[hits] - _PROXIMITY_WINDOW_WORDS,
                padded_pos[hits] + _PROXIMITY_WINDOW_WORDS + 1,
            ],
        )
        yield from (count(hits), density(hits), count(distinct_hits))
        yield from (
            count(hits[window_bounds[0] < window_bounds[1]]),
            count(hits[is_obfuscated[hits]]),
        )
