"""Licence classifier training: sparse logistic regression on the unigrams and bigrams of a paragraph.

Examples are generated from `licence_texts` and augmented with word dropout and noise words, so the dataset
size is fixed. There are two classes besides the families: `NONE` for non-licence text, and `UNKNOWN` for a
licence outside the known families. Calibration fits a temperature and an `UNKNOWN` bias on held-out examples
whose unknown licences were not seen in training, as will be the case at inference time.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import regex

from wharfline.llm import licence_texts as texts
from wharfline.llm.logistic import fit_sparse_multiclass, softmax

NONE, UNKNOWN = "none", "unknown"
WORD_PATTERN = r"[\p{L}\p{N}]+"
EXAMPLES_PER_CLASS = 90

_L1_PENALTY = 0.02
# Placeholder for any out-of-vocabulary word.
_OOV_TOKEN = "novelword"

NGram = tuple[str, ...]


@dataclass(frozen=True)
class LicenceModel:
    """A calibrated linear classifier that scores `classes` as `bias` plus the `weights` of each n-gram present.

    `templates` holds, for each class, one n-gram set per licence name and notice.
    """

    classes: list[str]
    bias: list[float]
    weights: dict[NGram, list[float]]
    templates: list[list[set[NGram]]]


def grams_of(text: str) -> set[NGram]:
    """Return the unigrams and bigrams of a text, excluding those made up entirely of stop words."""
    words = regex.findall(WORD_PATTERN, text.lower().replace("licence", "license"))
    return {
        ngram
        for ngram in (*zip(words), *pairwise(words))
        if not texts.STOP_WORDS.issuperset(ngram)
    }


def train(
    families: Mapping[str, texts.LicenceFamily] = texts.LICENCE_FAMILIES,
    examples_per_class: int = EXAMPLES_PER_CLASS,
) -> LicenceModel:
    """Fit and calibrate a classifier for the licence families. Training is deterministic.

    `examples_per_class` bounds the sample size: that many labelled paragraphs are generated for each family and
    for `UNKNOWN`. `NONE` gets four times as many, plus the ambiguous fragments of the family names.
    """
    classes = [NONE, UNKNOWN, *families]
    rng = random.Random(0)
    training = list(
        _generate_examples(
            families, texts.OTHER_LICENCES[0::2], examples_per_class, rng
        )
    )
    held_out = list(
        _generate_examples(
            families, texts.OTHER_LICENCES[1::2], examples_per_class, rng
        )
    )
    templates = [
        [],
        [],
        *[
            [grams_of(text) for text in (*family.names, *family.notices)]
            for family in families.values()
        ],
    ]
    sentences = [
        *texts.NON_LICENCE_SENTENCES,
        *_build_statements(texts.LicenceFamily(texts.OTHER_LICENCES[0::2])),
    ]
    sentences += [
        statement
        for family in families.values()
        for statement in _build_statements(family)
    ]
    vocabulary = {
        ngram: column
        for column, ngram in enumerate(
            sorted(set().union(*map(grams_of, sentences))), 1
        )
    }

    def vectorize(examples: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        features = np.zeros((len(examples), len(vocabulary) + 1), np.float32)
        for row, (_, text) in enumerate(examples):
            features[
                row, [0, *(vocabulary.get(ngram, 0) for ngram in grams_of(text))]
            ] = 1
        return features, np.array([classes.index(label) for label, _ in examples])

    coefficients = _calibrate(
        fit_sparse_multiclass(*vectorize(training), _L1_PENALTY), *vectorize(held_out)
    )
    template_ngrams = set().union(
        *(template for class_templates in templates for template in class_templates)
    )
    weights = {
        ngram: coefficients[column].round(4).tolist()
        for ngram, column in vocabulary.items()
    }
    pruned_weights = {
        ngram: values
        for ngram, values in weights.items()
        if any(values) or ngram in template_ngrams
    }
    return LicenceModel(classes, coefficients[0].tolist(), pruned_weights, templates)


def _build_statements(family: texts.LicenceFamily) -> list[str]:
    return [
        template.format(name)
        for template, name in product(texts.STATEMENT_TEMPLATES, family.names)
    ] + [*family.notices]


def _ambiguous_name_fragments(families: Mapping[str, texts.LicenceFamily]) -> list[str]:
    """Return the unigrams and bigrams from family names that do not identify a licence on their own."""
    names = [grams_of(name) for family in families.values() for name in family.names]
    fragments = [
        " ".join(ngram)
        for ngram in sorted(set().union(*names))
        if "license" not in ngram
    ]
    return [
        fragment
        for fragment in fragments
        if not any(name <= grams_of(fragment) for name in names)
    ]


def _generate_examples(
    families: Mapping[str, texts.LicenceFamily],
    other_licences: Sequence[str],
    per_class: int,
    rng: random.Random,
) -> Iterator[tuple[str, str]]:
    """Yield synthetic (label, paragraph) pairs."""
    common_words = " ".join(texts.NON_LICENCE_SENTENCES).split()
    legal_words = " ".join(
        notice for family in families.values() for notice in family.notices
    ).split()
    legal_bigrams = [
        bigram for bigram in map(" ".join, pairwise(legal_words)) if bigram.islower()
    ]

    def sample_noise(words: list[str], max_words: int) -> str:
        return f" {_OOV_TOKEN} ".join(
            ["", *rng.choices(words, k=rng.randint(0, max_words)), ""]
        )

    unknown = texts.LicenceFamily(
        (*other_licences, *[f"{_OOV_TOKEN} License"] * len(other_licences))
    )
    for label, family in {UNKNOWN: unknown, **families}.items():
        for _ in range(per_class):
            if family.notices and (not family.names or rng.random() < 0.3):
                words = rng.choice(family.notices).split()
                text = " ".join(
                    word
                    for word in words
                    if len(words) < 8 or word[0].isupper() or rng.random() > 0.15
                )
            else:
                text = rng.choice(texts.STATEMENT_TEMPLATES).format(
                    rng.choice(family.names)
                )
            yield label, f"{rng.choice(['', '', *texts.COPYRIGHT_LINES])} {text} {sample_noise(common_words, 4)}"
    yield from (
        (NONE, f"{fragment} {sample_noise(common_words, 2)}")
        for fragment in _ambiguous_name_fragments(families)
    )
    for _ in range(per_class):
        yield NONE, " ".join(rng.sample(texts.NON_LICENCE_SENTENCES, rng.randint(1, 3)))
        yield NONE, sample_noise(common_words + legal_words, 60)
        yield NONE, sample_noise(common_words + legal_words, 3)
        yield NONE, sample_noise(legal_words + legal_bigrams, 12)


def _calibrate(
    coefficients: np.ndarray, features: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Apply the temperature scaling and `UNKNOWN` bias that minimise log loss on the held-out examples."""
    logits = features @ coefficients
    is_unknown = np.arange(coefficients.shape[1]) == 1

    def log_loss(params: tuple[float, float]) -> float:
        probs = softmax(logits * params[0] + is_unknown * params[1])
        return -np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

    inverse_temperature, unknown_bias = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=log_loss
    )
    calibrated = coefficients * inverse_temperature
    calibrated[0] += is_unknown * unknown_bias
    return calibrated
