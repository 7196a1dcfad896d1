"""Score text toxicity using fuzzy lexicon matches and their surrounding context.

Every token is looked up in a :class:`~reelkin.llm.lexicon.FuzzyLexicon`. The context window around
a match determines how strongly it counts as quoted or as targeted at someone. A logistic model
converts the aggregated features to a probability. ``toxicity_training`` fits it to labelled texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import compress, count
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelkin.llm.lexicon import FuzzyLexicon, Match
from reelkin.llm.tasks import map_texts

# Common English insults that seed the lexicon when labelled data is scarce.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dimwit dumbass idiot imbecile jackass loser moron scum scumbag "
    "stupid".split()
)
# Reported-speech and second-person cues in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "called calling insult quote quoted reported said says slur term word wrote "
    "nannte sagte schrieb wort zitat citation dit mot écrit cita dijo escribió palabra".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself dein deine dich dir du toi tu vous eres tú usted".split()
)
QUOTATION_MARKS = '"“”„«»'
# Digits and symbols commonly substituted for letters.
LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
CONTEXT_WORDS = 8

_TOKEN = re.compile(rf"[\w@$]+|[{QUOTATION_MARKS}]")
_MARKS_WEIGHT, _REPORTING_WEIGHT = 0.7, 0.3
_WORD_CACHE_SIZE = 2**17


class ToxicityFeatures(NamedTuple):
    """Input features of the logistic model. All except ``constant`` are log1p-scaled."""

    constant: float
    spelled_out: float  # severity of exact matches, discounted when quoted
    misspelled: float  # additional severity from fuzzy matches
    aimed: float  # severity of matches near a second-person word
    quoted: float
    length: float  # thousands of tokens, since longer texts have more chance matches


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its feature weights. The defaults work without any training.

    Attributes:
        severities: Severity from 0 to 1 for each lower-case entry.
        ordinary_words: Allowlist of harmless words similar to an entry, e.g. "closer" to "loser".
        weights: By default, two insults or one targeted insult make a text toxic.
    """

    severities: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_TERMS, 1.0)
    )
    ordinary_words: Collection[str] = frozenset()
    weights: ToxicityFeatures = ToxicityFeatures(-4.0, 5.0, 4.0, 3.0, 0.0, 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the probability that each document is abusive, without a shuffle.

    The score depends only on the text, so identical texts get the same score. A null or empty
    text scores like any short text with no matches.
    """

    def score_texts(texts: Iterator[bytes]) -> Iterator[float]:
        matcher = TermMatcher(model)
        for text in texts:
            yield 0.5 + 0.5 * math.tanh(
                math.sumprod(model.weights, matcher.evidence(text)) / 2
            )

    return docs.withColumn("toxicity", map_texts(score_texts, "double"))


class TermMatcher:
    """Matches a model's lexicon terms in UTF-8 texts."""

    def __init__(self, model: ToxicityModel) -> None:
        self._model = model
        self._lexicon = FuzzyLexicon(model.severities)
        self._match = lru_cache(_WORD_CACHE_SIZE)(self._look_up)

    def evidence(self, text: bytes) -> ToxicityFeatures:
        """Extract features from a text, weighting each match by its severity and context."""
        tokens = _tokenize(text)
        matches = list(map(self._match, tokens))
        exact_sum = unquoted_sum = targeted_sum = quoted_sum = 0.0
        quote_count = prev_index = 0
        for index in compress(count(), matches):
            quote_count += sum(
                token in QUOTATION_MARKS for token in tokens[prev_index:index]
            )
            prev_index = index
            before = tokens[max(0, index - CONTEXT_WORDS) : index][::-1]
            after = tokens[index + 1 : index + 1 + CONTEXT_WORDS]
            # Require a nearby quotation mark so an unclosed quote can't discount all later matches.
            in_quotes = (
                quote_count % 2 == 1
                and _cue_proximity(QUOTATION_MARKS, before, after) > 0
            )
            reporting_proximity = _cue_proximity(REPORTING_WORDS, before, after)
            quote_weight = (
                _MARKS_WEIGHT * in_quotes + _REPORTING_WEIGHT * reporting_proximity
            )

            edits, entry = matches[index]
            severity = self._model.severities[entry] * (1 - quote_weight)
            exact_sum += severity * (edits == 0)
            unquoted_sum += severity
            targeted_sum += severity * _cue_proximity(
                SECOND_PERSON_WORDS, before, after
            )
            quoted_sum += self._model.severities[entry] * quote_weight
        return ToxicityFeatures(
            constant=1.0,
            spelled_out=math.log1p(exact_sum),
            misspelled=math.log1p(unquoted_sum) - math.log1p(exact_sum),
            aimed=math.log1p(targeted_sum),
            quoted=math.log1p(quoted_sum),
            length=math.log1p(len(tokens) / 1000),
        )

    def near_misses(self, text: bytes) -> list[str]:
        """Return the distinct words in a text that match as misspelled lexicon terms."""
        return [
            word
            for word in set(_tokenize(text))
            if (match := self._match(word)) and match.edits
        ]

    def _look_up(self, word: str) -> Match | None:
        if word in self._model.ordinary_words or word.isdigit():
            return None
        return self._lexicon.nearest(
            word if word.isalpha() else word.translate(LEETSPEAK_TABLE)
        )


def _tokenize(text: bytes) -> list[str]:
    return _TOKEN.findall(text.decode(errors="replace").lower())


def _cue_proximity(cues: Collection[str], *windows: Sequence[str]) -> float:
    """Return 1 for a cue adjacent to the match, decaying linearly to 0 outside the window.

    Each window must be ordered by increasing distance from the match.
    """
    distances = [
        distance
        for window in windows
        for distance, word in enumerate(window)
        if word in cues
    ]
    return 1 - min(distances, default=CONTEXT_WORDS) / CONTEXT_WORDS
