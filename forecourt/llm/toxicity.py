"""Score toxicity using fuzzy lexicon matches and their surrounding context.

A term that is quoted, reported or negated counts as a mention. Any other match counts as abuse, and
weighs more when it targets the reader. The score is a logistic function of these totals.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.llm.batches import with_computed_columns
from forecourt.llm.corpus import unique_column_name, sanitize_text
from forecourt.llm.lexicon import FuzzyLexicon, Match, Term
from forecourt.llm.words import Words, tokenize_normalized

THRESHOLD = 0.7

# Seed lexicon of English insults for use without labels, and harmless words one edit away.
INSULTS = (
    "asshole bastard cretin dumbass idiot imbecile jackass loser moron pathetic scum scumbag"
    " stupid worthless"
).split()
LOOKALIKES = (
    "apathetic boron bustard closer idiom laser loner looser lose loses lover lower maroon morn"
    " mormon poser wordless worthies"
).split()

# English cue words that direct a term at the reader, and those that report or negate what follows.
ADDRESS_CUES = "u ur you your youre yours yourself".split()
MENTION_CUES = (
    "aren called calling calls insult isn never not phrase quote quoted said saying says slur term"
    " word words wrote"
).split()

# Maximum distance, in tokens, from a term to a cue word or to its enclosing quotation marks.
CUE_WINDOW = 4
QUOTATION_WINDOW = 40

# Priors used before training: match strength by edit distance, and feature weights.
PRIOR_STRENGTHS = (1.0, 0.7, 0.5)
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "abuse": 2.0,
    "density": 1.5,
    "aimed": 2.0,
    "mentioned": 0.5,
}

# Quotation marks are replaced with these sentinels, which are then tokenized as words.
_OPENS, _CLOSES = "\x02", "\x03"
_OPENING_QUOTE_PATTERN = r"""[«„‚]|(^|[\s(\[:])["“‘']"""
_CLOSING_QUOTE_PATTERN = r"""["“”»]|['’]($|[\s.,;:!?)\]])"""

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1\1+")


def _deobfuscate(word: str) -> str:
    if not word.isalpha() and not word.isdigit():
        word = word.strip("*").translate(_LEETSPEAK_TABLE)
    return (
        _REPEATED_CHAR_PATTERN.sub(r"\1", word)
        if _REPEATED_CHAR_PATTERN.search(word)
        else word
    )


def tokenize_deobfuscated(texts: pa.Array) -> Words:
    """Tokenize into words and quotation marks, mapping ``1d10t`` and ``idiooot`` to ``idiot``."""
    texts = pc.replace_substring_regex(texts, _OPENING_QUOTE_PATTERN, f" {_OPENS} ")
    texts = pc.replace_substring_regex(texts, _CLOSING_QUOTE_PATTERN, f" {_CLOSES} ")
    words = tokenize_normalized(texts, also=f"@$*{_OPENS}{_CLOSES}".encode())
    return words._replace(vocabulary=[_deobfuscate(word) for word in words.vocabulary])


class _MatchContext:
    """Context lookups around the tokens at ``match_positions``, limited to each token's text."""

    def __init__(self, words: Words, match_positions: np.ndarray):
        self._words, self._hits = words, match_positions
        self._vocabulary = pa.array(words.vocabulary, pa.string())
        self.texts = np.searchsorted(words.offsets, match_positions, side="right") - 1

    def distances(self, cues: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's distance to the previous and next cue, or infinity if none."""
        is_cue = pc.is_in(self._vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.concatenate(
            [[-np.inf], np.flatnonzero(is_cue[self._words.codes]), [np.inf]]
        )
        prev_cue = cue_positions[np.searchsorted(cue_positions, self._hits) - 1]
        next_cue = cue_positions[
            np.searchsorted(cue_positions, self._hits, side="right")
        ]
        return (
            np.where(
                prev_cue >= self._words.offsets[self.texts],
                self._hits - prev_cue,
                np.inf,
            ),
            np.where(
                next_cue < self._words.offsets[self.texts + 1],
                next_cue - self._hits,
                np.inf,
            ),
        )

    def quoted(self) -> np.ndarray:
        prev_open_dist, next_open_dist = self.distances([_OPENS])
        prev_close_dist, next_close_dist = self.distances([_CLOSES])
        in_window = np.maximum(prev_open_dist, next_close_dist) <= QUOTATION_WINDOW
        return (
            in_window
            & (prev_open_dist < prev_close_dist)
            & (next_close_dist < next_open_dist)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and feature weights. The defaults cover common English insults without training.

    ``harmless`` words are excluded from fuzzy matching. ``strengths`` holds match strengths from
    0 to 1 that were learned from labels and override ``PRIOR_STRENGTHS``.
    """

    lexicon: FuzzyLexicon = field(
        default_factory=lambda: FuzzyLexicon([*map(Term, INSULTS)])
    )
    harmless: frozenset[str] = frozenset(LOOKALIKES)
    strengths: dict[Match, float] = field(default_factory=dict)
    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    def _strength(self, word: str) -> float:
        match = self.lexicon.match(word)
        if match is None or (match.edits and word in self.harmless):
            return 0.0
        return self.strengths.get(match, PRIOR_STRENGTHS[match.edits])

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return the feature matrix: one row per text, with columns in ``PRIOR_WEIGHTS`` order."""
        words = tokenize_deobfuscated(texts)
        strengths = np.array([self._strength(word) for word in words.vocabulary])[
            words.codes
        ]
        match_positions = np.flatnonzero(strengths)
        context = _MatchContext(words, match_positions)
        prev_mention_dist, _ = context.distances(MENTION_CUES)
        prev_address_dist, next_address_dist = context.distances(ADDRESS_CUES)
        mentioned = context.quoted() | (
            (prev_mention_dist <= CUE_WINDOW) & (prev_mention_dist < prev_address_dist)
        )
        targeted = ~mentioned & (
            np.minimum(prev_address_dist, next_address_dist) <= CUE_WINDOW
        )
        abuse, targeted, mentioned = (
            np.bincount(context.texts, strengths[match_positions] * mask, len(texts))
            for mask in (~mentioned, targeted, mentioned)
        )
        abuse_density = 100 * abuse / np.maximum(np.diff(words.offsets), 1)
        log_features = np.log1p([abuse, abuse_density, targeted, mentioned])
        return np.column_stack([np.ones(len(texts)), *log_features])

    def scores(self, texts: pa.Array) -> np.ndarray:
        return logistic((self.features(texts) * self.weights).sum(axis=1))


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _with_score(docs: DataFrame, model: ToxicityModel, score_column: str) -> DataFrame:
    return with_computed_columns(
        docs,
        [sanitize_text()],
        lambda texts: [model.scores(texts)],
        f"{score_column} double",
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a 0-1 ``score`` for the full ``text``, and ``predicted``: 1 if it is >= ``threshold``.

    Scoring uses only the text, needs no shuffle and preserves every row. Null or empty text gets
    the same low score as any text without a lexicon match.
    """
    scored = _with_score(docs, model, "score")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    score_column = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )
