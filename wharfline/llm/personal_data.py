"""Personal data (PII) detection using weak supervision, with no labelled text.

1. Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them (`span_labelers`).
2. Spark counts each combination of votes over the whole corpus. From those counts, expectation-
   maximisation estimates each labeler's reliability, and hence the probability that each span is PII.
3. Those probabilities are the soft labels for a logistic span classifier. It also uses word shape and
   context features, so it generalises to spans that no labeler covers.
4. The classifier scores every candidate. Valid e-mail addresses, IP addresses, card numbers and phone numbers
   are always reported, regardless of their score.

Texts are read twice and never shuffled.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from wharfline.llm.corpus import top_n_per_group, select_texts
from wharfline.llm.logistic import fit_binary, sigmoid
from wharfline.llm.span_labelers import (
    BASE_PII_PATTERNS,
    ENTITY_TYPES,
    LABELERS,
    Candidate,
    find_candidate_spans,
    votes,
    well_formed,
)
from wharfline.llm.tasks import map_chunks
from wharfline.runtime import materialize_with_size_stats

TRAINING_SPANS = 10_000

_SPANS_PER_COMBINATION = 200
_MAX_FEATURES = 600
_L2_PENALTY = 0.05
_EM_STEPS = 200
# Prior on each labeler's reliability, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20
_VOTES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.string()),
    }
)
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "base": pa.bool_(),
    "probability": pa.float64(),
}
_DETECTIONS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)


class Span(NamedTuple):
    """A PII span covering code points `start` to `end` (exclusive). `base` spans are always reported."""

    kind: str
    start: int
    end: int
    base: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    """A PII detector: the span classifier's `weights` and the `reliabilities` of the labelers used to train it."""

    weights: dict[str, float]
    reliabilities: dict[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return PII spans ordered by entity type and start, dropping non-base spans that overlap an earlier type."""
        spans_by_type: dict[str, list[Span]] = {}
        for candidate in find_candidate_spans(text):
            logit = sum(
                self.weights.get(feature, 0)
                for feature in _extract_features(candidate, votes(candidate))
            )
            is_base = candidate.kind in BASE_PII_PATTERNS
            if well_formed(candidate) > 0 if is_base else logit > 0:
                span = Span(
                    candidate.kind,
                    candidate.start,
                    candidate.end,
                    is_base,
                    float(sigmoid(logit)),
                )
                spans_by_type.setdefault(candidate.kind, []).append(span)
        detected: list[Span] = []
        for spans in spans_by_type.values():
            covered = _merge_spans(detected)
            detected += [
                span for span in spans if span.base or not _overlaps(span, covered)
            ]
        return detected

    def redact(self, text: str) -> str:
        """Replace each span with its entity type, e.g. `[EMAIL]`. Overlapping spans are merged first."""
        parts, position = [], 0
        for span in _merge_spans(self.spans(text)):
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
            position = span.end
        return "".join([*parts, text[position:]])


def fit_detector(
    documents: DataFrame, training_spans: int = TRAINING_SPANS
) -> Detector:
    """Fit a detector on a corpus, estimating labeler reliabilities from all candidate spans.

    The classifier is trained on at most `training_spans` candidates, sampled evenly across combinations of
    entity type and votes. If there are no candidates, the detector reports only base spans.
    """
    candidates = materialize_with_size_stats(
        map_chunks(
            select_texts(documents), _vote, from_arrow_schema(_VOTES_SCHEMA).toDDL()
        )
    )
    vote_counts = candidates.groupBy("votes").count().orderBy("votes").collect()
    reliabilities = estimate_reliabilities(
        _to_vote_matrix(vote_counts), np.array([row["count"] for row in vote_counts])
    )
    ranked = top_n_per_group(
        candidates.distinct(),
        ["kind", "votes"],
        "xxhash64(features)",
        _SPANS_PER_COMBINATION,
    )
    sample = ranked.orderBy("rank", "kind", "votes").take(training_spans)
    weights = _fit_classifier(
        [row.features for row in sample],
        _posteriors(_to_vote_matrix(sample), reliabilities),
    )
    names = [*(labeler.__name__ for labeler in LABELERS), "unsupported"]
    return Detector(weights, dict(zip(names, reliabilities.tolist())))


def find_personal_data(
    documents: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Return each row's `doc_id` and its `spans` as `Span` structs, ordered by `ENTITY_TYPES` and start.

    If no detector is given, one is fitted on the documents. Rows are processed independently, including those
    with null or duplicate ids. Null or empty text has no spans. Empty input produces empty output.
    """
    detector = detector or fit_detector(documents)

    def detect_batch(piece: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            [piece["doc_id"], list(map(detector.spans, piece["text"].to_pylist()))],
            _DETECTIONS_SCHEMA,
        )

    return map_chunks(
        select_texts(documents),
        detect_batch,
        from_arrow_schema(_DETECTIONS_SCHEMA).toDDL(),
    )


def redact_personal_data(
    documents: DataFrame, detector: Detector | None = None
) -> DataFrame:
    """Return each row's `doc_id` and its `text` with the spans from `find_personal_data` redacted."""
    detector = detector or fit_detector(documents)

    def redact_batch(piece: pa.RecordBatch) -> pa.RecordBatch:
        texts = list(map(detector.redact, piece["text"].to_pylist()))
        return pa.record_batch({"doc_id": piece["doc_id"], "text": texts})

    return map_chunks(
        select_texts(documents), redact_batch, "doc_id bigint, text string"
    )


def estimate_reliabilities(vote_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, given vote combinations and their counts.

    Uses the model of Dawid and Skene (1979) with one parameter per labeler. Assumes that labeler errors are
    independent, abstentions are uninformative, and no labeler is worse than chance.
    """
    reliabilities = np.full(vote_matrix.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        pii_probs = _posteriors(vote_matrix, reliabilities)[:, None]
        correct = counts @ (
            (vote_matrix > 0) * pii_probs + (vote_matrix < 0) * (1 - pii_probs)
        )
        reliabilities = (correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / (
            counts @ (vote_matrix != 0) + _PRIOR_VOTES
        )
        reliabilities = np.clip(reliabilities, 0.55, 0.99)
    return reliabilities


def _posteriors(vote_matrix: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    return sigmoid(vote_matrix @ np.log(reliabilities / (1 - reliabilities)))


def _to_vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS) + 1)


def _vote(piece: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for text in piece["text"].to_pylist():
        for candidate in find_candidate_spans(text):
            span_votes = votes(candidate)
            rows.append(
                {
                    "kind": candidate.kind,
                    "votes": span_votes,
                    "features": _extract_features(candidate, span_votes),
                }
            )
    return pa.RecordBatch.from_pylist(rows, _VOTES_SCHEMA)


def _extract_features(candidate: Candidate, span_votes: list[int]) -> list[str]:
    """Extract classifier features. The span text itself is excluded so that no PII is stored or learned."""
    shape = candidate.text[:64]
    for pattern, replacement in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "0")):
        shape = regex.sub(pattern, replacement, shape)
    span_features = [
        "",
        f"shape {shape[:12]}",
        f"size {len(candidate.text).bit_length()}",
    ]
    span_features += [
        f"after {word}" for word in dict.fromkeys(candidate.before) if word.isalpha()
    ]
    vote_features = [
        f"{labeler.__name__} {vote}"
        for labeler, vote in zip(LABELERS, span_votes)
        if vote
    ]
    return [
        *(f"{candidate.kind}: {feature}" for feature in span_features),
        *vote_features,
    ]


def _fit_classifier(
    examples: list[list[str]], soft_labels: np.ndarray
) -> dict[str, float]:
    feature_counts = Counter(
        feature for features in examples for feature in features
    ).most_common()
    # Sort vote and entity type features first so they are always kept, however rare they are.
    feature_counts.sort(key=lambda entry: bool(entry[0].partition(": ")[2]))
    vocabulary = {
        feature: column
        for column, (feature, _) in enumerate(feature_counts[:_MAX_FEATURES])
    }
    feature_matrix = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, features in enumerate(examples):
        feature_matrix[
            row, [vocabulary[feature] for feature in features if feature in vocabulary]
        ] = 1
    return dict(
        zip(vocabulary, fit_binary(feature_matrix, soft_labels, _L2_PENALTY).tolist())
    )


def _merge_spans(spans: list[Span]) -> list[Span]:
    """Merge overlapping spans and return them sorted by start."""
    merged: list[Span] = []
    for span in sorted(
        spans, key=lambda span: (span.start, ENTITY_TYPES.index(span.kind))
    ):
        if merged and span.start < merged[-1].end:
            merged[-1] = merged[-1]._replace(end=max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def _overlaps(span: Span, merged: list[Span]) -> bool:
    index = bisect_left(merged, span.end, key=lambda other: other.start)
    return index > 0 and merged[index - 1].end > span.start
