"""Cheap, noisy labelling functions for toxicity: lexicons and regex patterns that fire or abstain."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landweave.llm.arrays import parent_indices
from landweave.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    build_translation_table,
)
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

TRANSLATION_TABLE = build_translation_table(LOWER_ALPHANUMERIC, lower=True)
# Each word yields one term per form: the whole word, and byte prefixes that approximate stemming.
TERM_FORMS = (None, 6, 4)
FORM_MASK = np.uint64(3)
PREFILTER_BITS = 20
# Lower bound on the word count used for rates, so that a single word cannot flag a short text as toxic.
MIN_TEXT_LENGTH = 100


class HashedTerms:
    """The term hashes of a text column, grouped by form, and the text index of each word.

    The low bits of each hash encode its form.
    """

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.words = TokenizedTexts(texts, TRANSLATION_TABLE)
        form_hashes = enumerate(
            self.words.hashes(prefix_bytes) for prefix_bytes in TERM_FORMS
        )
        self.hashes = np.concatenate(
            [hashes & ~FORM_MASK | np.uint64(form) for form, hashes in form_hashes]
        )
        self.holders = parent_indices(self.words.counts)
        self.hundreds = np.maximum(self.words.counts, MIN_TEXT_LENGTH) / 100


class Vocabulary:
    """A set of term hashes, with a prefilter on their high bits that rejects most non-members in one lookup."""

    def __init__(self, *term_lists: Sequence[int]):
        self.terms = np.unique(
            np.array([0, *(term for terms in term_lists for term in terms)], np.uint64)
        )
        self._possible = np.zeros(1 << PREFILTER_BITS, bool)
        self._possible[self.terms >> np.uint64(64 - PREFILTER_BITS)] = True

    def find(self, hashed_terms: HashedTerms) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and the vocabulary index of every occurrence of a vocabulary term."""
        candidates = np.flatnonzero(
            self._possible[
                (hashed_terms.hashes >> np.uint64(64 - PREFILTER_BITS)).view(np.int64)
            ]
        )
        term_idx = (
            np.searchsorted(self.terms, hashed_terms.hashes[candidates], side="right")
            - 1
        )
        is_match = self.terms[term_idx] == hashed_terms.hashes[candidates]
        return (
            candidates[is_match] % max(len(hashed_terms.words.starts), 1),
            term_idx[is_match],
        )


@dataclass(frozen=True)
class Lexicon:
    """Fires on texts with at least ``min_hits`` matching words in total and ``min_rate`` per hundred words.

    If ``inverted``, it fires on all other texts instead.
    """

    name: str
    terms: tuple[int, ...]
    min_hits: int = 1
    min_rate: float = 0.1
    toxic: bool = True
    inverted: bool = False

    @classmethod
    def of(cls, name: str, words: str, **options) -> "Lexicon":
        """Build a lexicon from the words in a string, matching whole words only."""
        hashes = HashedTerms(pa.array([words])).hashes
        return cls(name, tuple(hashes[hashes & FORM_MASK == 0].tolist()), **options)

    def fires(self, hits: np.ndarray, length_in_hundreds: np.ndarray) -> np.ndarray:
        """Return whether the lexicon fires on each text, given its hit count and length in hundreds of words."""
        return (
            (hits >= self.min_hits) & (hits >= self.min_rate * length_in_hundreds)
        ) != self.inverted


@dataclass(frozen=True)
class Pattern:
    """Fires on texts that contain a match for an RE2 regular expression."""

    name: str
    regex: str
    toxic: bool = True
    terms = ()

    def fires(self, hits: np.ndarray, length_in_hundreds: np.ndarray) -> np.ndarray:
        """Return whether the pattern matched each text, regardless of text length."""
        return hits > 0


LabellingFunction = Lexicon | Pattern

# Common abusive English terms, and phrases that indicate abuse or courtesy.
DEFAULT_LABELLING_FUNCTIONS = (
    Lexicon.of(
        "insults",
        "cretin dumb dumbass fool idiot idiotic idiots imbecile moron moronic morons stupid",
    ),
    Lexicon.of(
        "name_calling",
        "bastard clown clowns coward creep freak jerk liar loser losers psycho weirdo",
    ),
    Lexicon.of(
        "dehumanising",
        "filth garbage maggot parasite parasites scum scumbag subhuman trash vermin",
    ),
    Lexicon.of(
        "contempt",
        "despicable disgusting hideous pathetic repulsive revolting ugly useless vile worthless",
    ),
    Lexicon.of(
        "profanity",
        "asshole bitch bullshit crap dickhead fuck fucked fucking prick shit shitty wanker",
    ),
    Pattern(
        "attack",
        r"(?i)\byou(?:'re| are) (?:such an?|an? (?:complete|total|absolute)|nothing but|a waste)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:i|we)(?:'ll| will| am going to| are going to) (?:kill|hurt|destroy|beat|end) you\b",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(shut up|go to hell|drop dead|kill yourself|nobody (likes|wants) you|i hate you)\b",
    ),
    Pattern(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"
    ),
    Pattern(
        "courtesy",
        r"(?i)\b(?:thank you|kind regards|much appreciated|you(?:'re| are) welcome)\b",
        toxic=False,
    ),
)


class LabellingFunctionSet:
    """Labelling functions that share a vocabulary, so each text is scanned once for all of their terms."""

    def __init__(self, labelling_functions: Sequence[LabellingFunction]):
        self.voters = list(labelling_functions)
        self.vocabulary = Vocabulary(*(lf.terms for lf in labelling_functions))
        self._listed = [
            np.isin(self.vocabulary.terms, np.array(lf.terms, np.uint64))
            for lf in labelling_functions
        ]

    def hits(self, hashed_terms: HashedTerms) -> np.ndarray:
        """Count hits per text (row) and labelling function (column): matching words for lexicons, 0/1 for patterns."""
        word_idx, term_idx = self.vocabulary.find(hashed_terms)
        hits = np.zeros((len(hashed_terms.texts), len(self.voters)), np.int64)
        for column, (lf, in_lexicon) in enumerate(zip(self.voters, self._listed)):
            if isinstance(lf, Pattern):
                hits[:, column] = pc.match_substring_regex(
                    hashed_terms.texts, lf.regex
                ).fill_null(False)
            else:
                hits[:, column] = np.bincount(
                    hashed_terms.holders[np.unique(word_idx[in_lexicon[term_idx]])],
                    minlength=len(hits),
                )
        return hits

    def votes(self, hashed_terms: HashedTerms) -> np.ndarray:
        """Return whether each labelling function (column) fires on each text (row)."""
        columns = zip(self.voters, self.hits(hashed_terms).T)
        return np.column_stack(
            [lf.fires(hits, hashed_terms.hundreds) for lf, hits in columns]
        )
