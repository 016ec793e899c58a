"""Two-stage language identification: predict the family first, then the language within it.

Both stages use one-versus-one voting among linear support vector machines (SVMs) over hashed
character n-grams. The SVM for two related languages is trained on those two alone, so its weights
capture the features that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, inline, lit, pmod, xxhash64

from martwright.functions.columns import literal
from martwright.llm.lookups import Lookup
from martwright.llm.svm import confidence, fit_svms, decision_function, sparse_vector
from martwright.llm.text import text_or_empty
from martwright.llm.words import character_ngrams
from martwright.operators.ordered import top_n_per_group
from martwright.sources.scratch import materialize, scratch_step

UNDETERMINED = "und"
NGRAM_SIZES = range(1, 4)
HASH_BITS = 16
EXAMPLES_PER_CLASS = 2000
COST = 10.0

# ISO 639-1 codes of closely related languages. Any other code is a family of its own.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("hi", "mr", "ne", "sa"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

_LETTER = r"\p{L}"
# Spark applies a top-N limit before the shuffle only for small N, so sampling is done in shards.
_EXAMPLES_PER_SHARD = 500


class OneVsOneClassifier(NamedTuple):
    """A classifier with one SVM per pair of classes (`sides`), each a group of languages."""

    sides: list[list[str]]
    first_machine: int

    def machines(self) -> list[tuple[int, tuple[int, int]]]:
        """Return each SVM's index with its (positive, negative) class indices."""
        return list(
            enumerate(combinations(range(len(self.sides)), 2), self.first_machine)
        )

    def vote(self, svm_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes and its minimum margin for each row of scores."""
        votes = np.zeros((len(svm_scores), len(self.sides)))
        min_margins = np.full_like(votes, np.inf)
        for svm_index, class_pair in self.machines():
            for class_index, sign in zip(class_pair, (1, -1), strict=True):
                margin = sign * svm_scores[:, svm_index]
                votes[:, class_index] += margin > 0
                min_margins[:, class_index] = np.minimum(
                    min_margins[:, class_index], margin
                )
        predicted_class = (votes + confidence(min_margins) / 2).argmax(axis=1)
        return predicted_class, min_margins[np.arange(len(svm_scores)), predicted_class]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A family classifier, one language classifier per family, and the weights of all SVMs."""

    between: OneVsOneClassifier
    within: list[OneVsOneClassifier]
    weights: np.ndarray

    def identify(self, text: Column) -> Column:
        """Predict the language of each full text, as a struct of `lang` and a `score` from 0 to 1.

        The score is the confidence of the smallest margin across both stages, so it is below 0.5
        only if the SVMs disagree. Ties are broken by minimum margin, then by name. Returns `und`
        with score 0 if the text is null or has no letters, or if the model had no training data.
        """

        @arrow_udf("lang string, score double")
        def predict_languages(texts: pa.Array) -> pa.Array:
            lang, score = self._predict(texts)
            columns = [pa.array(lang, pa.string()), pa.array(score)]
            return pa.StructArray.from_arrays(columns, ["lang", "score"])

        return predict_languages(text_or_empty(text))

    def _predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lang = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if not self.within:
            return lang, score
        has_letter = np.asarray(
            pc.match_substring_regex(texts, _LETTER).fill_null(False)
        )
        svm_scores = decision_function(texts, _featurize, self.weights)
        family, family_margin = self.between.vote(svm_scores)
        for family_index, classifier in enumerate(self.within):
            rows = np.flatnonzero(has_letter & (family == family_index))
            predicted_class, margin = classifier.vote(svm_scores[rows])
            lang[rows] = np.array(classifier.sides, object)[predicted_class, 0]
            score[rows] = confidence(np.minimum(margin, family_margin[rows]))
        return lang, score


def fit_language_identifier(
    labelled: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
) -> LanguageIdentifier:
    """Train on `text` and `lang`, with at most `examples_per_class` texts per class of each SVM.

    Texts are sampled by hash, and a family's quota is split evenly among its languages. Rows with
    no language or no letters are skipped, and (text, lang) pairs are deduplicated. Other columns
    are ignored.
    """
    with scratch_step(labelled.sparkSession):
        examples = materialize(_sample_examples(labelled, examples_per_class))
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        classifiers = _build_classifiers(languages, families)
        assignments = {lang: [] for lang in languages}
        for classifier in classifiers:
            for svm_index, class_pair in classifier.machines():
                for class_index in class_pair:
                    quota = max(
                        examples_per_class // len(classifier.sides[class_index]), 1
                    )
                    assignment = {
                        "problem": svm_index,
                        "positive": class_index == class_pair[0],
                        "quota": quota,
                    }
                    for lang in classifier.sides[class_index]:
                        assignments[lang].append(assignment)
        assignments_type = (
            "map<string, array<struct<problem: int, positive: boolean, quota: int>>>"
        )
        training_rows = examples.select(
            "*", inline(literal(assignments, assignments_type)[col("lang")])
        )
        num_svms = sum(len(classifier.machines()) for classifier in classifiers)
        weights = fit_svms(
            training_rows.filter("position <= quota"), num_svms, 1 << HASH_BITS, COST
        )
    return LanguageIdentifier(classifiers[0], classifiers[1:], weights)


def _sample_examples(labelled: DataFrame, per_language: int) -> DataFrame:
    """Sample each language on text hashes first, so only selected texts are sorted or shuffled."""
    lang = col("lang")
    is_valid = lang.isNotNull() & (lang != UNDETERMINED) & col("text").rlike(_LETTER)
    texts = labelled.filter(is_valid).select(
        lang, "text", xxhash64("text").alias("draw")
    )
    shard = pmod("draw", lit(-(-per_language // _EXAMPLES_PER_SHARD))).alias("lane")
    hashes = texts.select(lang, "draw", shard).distinct()
    top_per_shard = top_n_per_group(
        hashes, ["lang", "lane"], ["draw"], _EXAMPLES_PER_SHARD
    )
    sampled_hashes = top_n_per_group(
        top_per_shard.select(lang, "draw"), ["lang"], ["draw"], per_language
    )
    sampled_texts = texts.join(
        Lookup.of(sampled_hashes).hinted(), ["lang", "draw"]
    ).distinct()
    return sampled_texts.withColumn(
        "vector", sparse_vector(text_or_empty(), _featurize)
    ).drop("text")


def _build_classifiers(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> list[OneVsOneClassifier]:
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    groups: dict[str, list[str]] = {}
    for lang in languages:
        groups.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    classifiers = [OneVsOneClassifier(list(groups.values()), 0)]
    for group in groups.values():
        svm_offset = classifiers[-1].first_machine + len(classifiers[-1].machines())
        classifiers.append(OneVsOneClassifier([[lang] for lang in group], svm_offset))
    return classifiers


def _featurize(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed n-grams and the square roots of their relative frequencies (unit L2 norm)."""
    ngrams, counts = character_ngrams(text, NGRAM_SIZES, HASH_BITS)
    return ngrams, np.sqrt(counts / counts.sum())
