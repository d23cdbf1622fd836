"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed greedily into the longest phrases that occur in a language's reference text.
Encoding a phrase costs log2(reference length) bits, so the phrase count times that cost estimates
the cross-entropy, which is comparable across languages with different amounts of reference text.
"""

from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from wearwatch.llm.selection import bounded_sample
from wearwatch.llm.suffix_automaton import Stretches, SuffixAutomaton
from wearwatch.llm.tasks import map_texts
from wearwatch.llm.words import flatten_bytes, make_translation_table

UNDETERMINED = "und"

_MIN_REFERENCE_BYTES = 1024
_LETTERS = make_translation_table(ascii_lowercase)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A suffix automaton and a per-phrase cost in bits for each language, in alphabetical order."""

    languages: list[str]
    automata: list[SuffixAutomaton]
    phrase_bits: np.ndarray

    def identify(self, text: Column | str = "text") -> Column:
        """Predict the language of each full text, as a struct of ``lang`` and ``score``.

        ``score`` is the fraction of bits the best language saves over the second best: 0 for a tie,
        which is broken alphabetically, and 1 if there is only one language. The result is ``und``
        with score 0 if the text is null or has no letters, or if the model has no languages.
        """
        return map_texts(
            make_valid_utf8(text), self._identify, "lang string, score double"
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        lang_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if self.languages and has_letter.true_count:
            mask = has_letter.to_numpy(zero_copy_only=False)
            bits = (
                self._count_phrases(texts.filter(has_letter))
                * self.phrase_bits[:, None]
            )
            best_bits, *other_bits = np.sort(bits, axis=0)
            lang_index[mask] = bits.argmin(axis=0)
            score[mask] = 1 - best_bits / other_bits[0] if other_bits else 1
        lang = pa.array([*self.languages, UNDETERMINED]).take(lang_index)
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    def _count_phrases(self, texts: pa.Array) -> np.ndarray:
        """Return phrase counts with shape (languages, texts)."""
        segments = Stretches.of(*_normalise_texts(texts))
        return np.stack(
            [automaton.count_phrases(segments) for automaton in self.automata]
        )


def fit_language_identifier(
    examples: DataFrame,
    language_bytes: int = 128 << 10,
    total_bytes: int = 8 << 20,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit a language identifier on ``examples`` (``lang``, ``text``).

    Each language's reference text is a seeded sample of its distinct texts, capped at
    ``language_bytes``, or lower if the total would exceed ``total_bytes``. The model uses about
    15 bytes per byte of reference text. To keep its size bounded, ``total_bytes`` must allow at
    least 1 KiB per language. Rows with no language or no letters are ignored, as are other columns.
    """
    labelled = examples.selectExpr("STRING(lang) AS stratum", "text").filter(
        "stratum IS NOT NULL"
    )
    n_languages = labelled.select("stratum").distinct().count()
    if n_languages * _MIN_REFERENCE_BYTES > total_bytes:
        raise ValueError(
            f"total_bytes={total_bytes} is too little for {n_languages} languages"
        )
    budget = min(language_bytes, -(-total_bytes // max(n_languages, 1)))

    def build_model(sample: pa.Table) -> pa.Table:
        # Sort short texts first, so that one long text cannot use up the whole budget.
        texts = sample.sort_by([("size", "ascending"), ("text", "ascending")])["text"]
        reference = _normalise_texts(pa.array([" ".join(texts.to_pylist())]))[0][
            :budget
        ]
        automaton = SuffixAutomaton.of(reference.tobytes())
        return pa.table(
            {
                "lang": sample["stratum"][:1],
                "phrase_bits": [np.log2(max(len(reference), 256))],
                "labels": [automaton.labels],
                "targets": [automaton.targets],
            }
        )

    model = (
        bounded_sample(labelled.filter(col("text").rlike(r"\p{L}")), 2 * budget, seed)
        .selectExpr("stratum", "make_valid_utf8(text) AS text", "length(text) AS size")
        .groupBy("stratum")
        .applyInArrow(
            build_model,
            "lang string, phrase_bits double, labels array<short>, targets array<int>",
        )
        .toArrow()
        .sort_by("lang")
    )
    automata = [
        SuffixAutomaton(labels.values.to_numpy(), targets.values.to_numpy())
        for labels, targets in zip(model["labels"], model["targets"], strict=True)
    ]
    return LanguageIdentifier(
        model["lang"].to_pylist(), automata, model["phrase_bits"].to_numpy()
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and collapse each run of ASCII non-letters to a space; return bytes and offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data = np.frombuffer(data.translate(_LETTERS), np.uint8)
    is_space = data == ord(" ")
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    extra_spaces = np.flatnonzero(is_space & follows_boundary[:-1])
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )
