"""Detect toxic passages as the maximal-scoring segments of a text's token log-odds.

Each token's log-odds of coming from toxic rather than clean text is estimated from labelled documents with a Dirichlet
prior. Word forms too rare to estimate individually are pooled by stem. Every other token incurs a small penalty, so a
passage ends where toxic tokens become sparse, and a single linear scan finds all maximal segments (Ruzzo and Tompa,
ISMB 1999).

In clean text of n tokens, the expected number of segments scoring at least S is about K n exp(-lambda S) (Karlin and
Altschul, PNAS 1990). This extreme-value distribution is fitted to the clean examples. It is used to test passages for
significance, normalize for text length, and aggregate passage scores into a document-level evidence score.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_union,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.llm.shingles import shingle_hashes
from tallyhouse.llm.texts import map_texts, pieces, quoted
from tallyhouse.operators.skew import lookup_join
from tallyhouse.sources.workspace import Scratch

_TOKEN = re.compile(r"\w+")
# Tokens longer than this are stemmed by truncating them to this many characters.
_STEM_LENGTH = 5

# Dirichlet prior pseudocount per token, split between the classes in proportion to their size.
_PRIOR_COUNT = 1.0
# Prior odds that a token indicates toxicity. Most tokens that correlate with it in a sample do so by chance.
_PRIOR_ODDS = 1e-3
_MIN_WEIGHT = 0.5
# Tokens with at least this weight are reliable on their own and are excluded from their stem's counts.
_CONFIDENT_WEIGHT = 2.0
# Penalty per neutral token: a passage keeps extending while about one token in a hundred is strongly toxic.
_DRIFT = 0.05
# Length smoothing: added to each text's token count so that one ambiguous word doesn't flag a very short text.
_ADDED_TOKENS = 300

# A sketch holds a text's smallest shingle hashes. The first few are blocking keys for near-duplicate candidates, and
# the full sketch is used to verify similarity.
_SKETCH_SIZE = 64
_PROPOSALS = 3
_LEAST_RESEMBLANCE = 0.6
# Sample weights are stored as fixed-point integers so that sums don't depend on row order.
_FIXED_POINT_SCALE = 2**24

# Maps a token or stem to its (toxic, clean) counts.
_Counts = dict[str, tuple[float, float]]


@dataclass(frozen=True)
class Lexicon:
    """Weights of the tokens and stems that indicate toxicity."""

    tokens: dict[str, float]
    stems: dict[str, float]

    def segments(self, tokens: Sequence[str]) -> list[tuple[int, int, float]]:
        """Return the maximal-scoring segments, scoring each token as the larger of its own and its stem's weight."""
        weights, stems = self.tokens, self.stems
        hits = [
            (
                position,
                max(
                    weights.get(token, 0.0),
                    stems.get(token[:_STEM_LENGTH], 0.0) * (len(token) > _STEM_LENGTH),
                ),
            )
            for position, token in enumerate(tokens)
            if token in weights
            or (token[:_STEM_LENGTH] in stems and len(token) > _STEM_LENGTH)
        ]
        return maximal_segments(hits)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the Karlin-Altschul K (``rate``) and lambda (``decay``) of clean text, and a logistic calibration."""

    lexicon: Lexicon
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    def surprise(self, score: float, n_tokens: int) -> float:
        """Return the negative log E-value of a passage with this score in a text of ``n_tokens`` tokens."""
        return self.decay * score - math.log(self.rate * n_tokens)

    def evidence(self, scores: Sequence[float], n_tokens: int) -> float:
        """Sum the negative log E-values of passages with an E-value below 1, applying log1p to dampen large sums."""
        return math.log1p(
            sum(
                max(0.0, self.surprise(score, n_tokens + _ADDED_TOKENS))
                for score in scores
            )
        )

    def probability(self, evidence: float) -> float:
        """Return the probability that a text with this evidence score is labelled toxic."""
        return 0.5 + 0.5 * math.tanh((self.intercept + self.slope * evidence) / 2)


def maximal_segments(
    hits: Sequence[tuple[int, float]], drift: float = _DRIFT
) -> list[tuple[int, int, float]]:
    """Find all maximal-scoring segments in linear time, as (first position, last position, score) tuples.

    ``hits`` holds the (position, score) pairs with a positive score, in ascending order of position. All other
    positions score ``-drift``.
    """
    # Each candidate segment holds its first and last position, the cumulative score before and after it, and the
    # index of the nearest earlier candidate that starts from a lower cumulative score.
    stack: list[tuple[int, int, float, float, int]] = []
    total, prev_position = 0.0, -1
    for position, score in hits:
        low = total - drift * (position - prev_position - 1)
        first, total, prev_position, lower_idx = (
            position,
            low + score,
            position,
            len(stack) - 1,
        )
        while True:
            while lower_idx >= 0 and stack[lower_idx][2] >= low:
                lower_idx = stack[lower_idx][4]
            if lower_idx < 0 or stack[lower_idx][3] >= total:
                break
            first, _, low, _, next_lower_idx = stack[lower_idx]
            del stack[lower_idx:]
            lower_idx = next_lower_idx
        stack.append((first, position, low, total, lower_idx))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text_col: str = "text",
    doc_id_col: str = "doc_id",
    label_col: str = "toxic",
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train a model on documents labelled 0 or 1, sampling at most ``max_examples`` ids by hash.

    An id with conflicting labels is treated as toxic. Null ids and texts with no tokens are ignored. All other sampled
    rows are used, but exact and near duplicates of a text share the weight of a single example. The model keeps every
    token with a nonzero weight. If either class is missing, all texts get the same score: the smoothed toxic rate.
    """
    sampled_labels = (
        labels.select(
            quoted(doc_id_col).alias("id"), quoted(label_col).cast("int").alias("toxic")
        )
        .filter(col("id").isNotNull() & col("toxic").isin(0, 1))
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64(lit("toxicity"), "id"), "id")
        .limit(max_examples)
    )
    labelled = docs.select(
        quoted(doc_id_col).alias("id"), quoted(text_col).alias("text")
    ).join(broadcast(sampled_labels), "id")
    tokenized = map_texts(
        labelled,
        "text",
        ["toxic"],
        _tokenize_and_sketch,
        "tokens string, sketch array<long>",
    )
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        examples = scratch.save(
            tokenized.filter(col("tokens") != "").withColumn(
                "digest", xxhash64("tokens")
            )
        )
        sample_weights = scratch.save(
            _compute_near_duplicate_weights(
                examples.select("toxic", "digest", "sketch")
            )
        )
        examples = lookup_join(examples, sample_weights, ["toxic", "digest"]).select(
            "toxic", "tokens", "parts"
        )
        counts = examples.mapInArrow(
            _count_tokens, "token string, in_toxic long, in_clean long"
        ).groupBy("token")
        counts = scratch.save(
            counts.agg(
                *(
                    (F.sum(c) / _FIXED_POINT_SCALE).alias(c)
                    for c in ("in_toxic", "in_clean")
                )
            )
        )
        token_stats = _collect_token_stats(counts)
        loo_scores = scratch.save(_leave_one_out_scores(examples, token_stats))
        return _calibrate_model(ToxicityModel(token_stats.lexicon()), loo_scores)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    max_e_value: float = 0.05,
) -> DataFrame:
    """Return the ``keep`` columns plus each document's toxicity ``score`` (0 to 1) and significant ``passages``.

    Each passage has a ``start`` and exclusive ``end`` offset in code points, its summed ``log_odds``, and an
    ``e_value`` of at most ``max_e_value``. The E-value is the expected number of passages scoring at least as high in
    clean text of the same length.

    Null or empty text gets no passages and the minimum score. Duplicate rows are preserved, and output columns replace
    ``keep`` columns of the same name. Empty input gives an empty result. Time and memory are linear in text length.
    """

    def score_text(text: str) -> tuple[float, list[tuple]]:
        lowercased = _lowercase_same_length(text)
        tokens = _TOKEN.findall(lowercased)
        segments = model.lexicon.segments(tokens)
        e_values = [
            math.exp(-model.surprise(score, len(tokens))) for _, _, score in segments
        ]
        significant = [
            (*segment, e_value)
            for segment, e_value in zip(segments, e_values)
            if e_value <= max_e_value
        ]
        spans = (
            [match.span() for match in _TOKEN.finditer(lowercased)]
            if significant
            else []
        )
        passages = [
            (spans[first][0], spans[last][1], *rest)
            for first, last, *rest in significant
        ]
        return (
            model.probability(
                model.evidence([score for _, _, score in segments], len(tokens))
            ),
            passages,
        )

    def score_batch(texts: pa.Array) -> dict[str, Sequence]:
        return dict(
            zip(("score", "passages"), zip(*map(score_text, texts.to_pylist())))
        )

    schema = "score double, passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
    return map_texts(docs, text_col, keep, score_batch, schema)


def _lowercase_same_length(text: str) -> str:
    """Lowercase the text without changing its length. Only the dotted capital I would otherwise expand."""
    return text.replace("İ", "i").lower()


def _tokenize_and_sketch(texts: pa.Array) -> dict[str, list]:
    tokens = [
        " ".join(_TOKEN.findall(_lowercase_same_length(text)))
        for text in texts.to_pylist()
    ]
    return {
        "tokens": tokens,
        "sketch": [shingle_hashes(text.encode(), 5)[:_SKETCH_SIZE] for text in tokens],
    }


def _compute_near_duplicate_weights(examples: DataFrame) -> DataFrame:
    """Compute the fixed-point sample weight (``parts``) per row for each ``toxic`` and ``digest`` pair.

    Near duplicates share the weight of one example; otherwise every word of a heavily duplicated toxic text would look
    predictive. Texts in the same class that share a blocking shingle are compared with one representative, and join
    its cluster only if the Jaccard similarity estimated from their sketches meets the threshold.
    """
    texts = examples.groupBy("toxic", "digest", "sketch").agg(
        count("*").alias("n_rows")
    )
    candidates = texts.withColumn("shingle", explode(F.slice("sketch", 1, _PROPOSALS)))
    representative = F.min(struct("digest", "sketch"))
    buckets = candidates.groupBy("toxic", "shingle").agg(
        representative.alias("head"), count("*").alias("n")
    )
    union_sketch = F.slice(
        sort_array(array_union("sketch", "head.sketch")), 1, _SKETCH_SIZE
    )
    jaccard = size(
        array_intersect(array_intersect(union_sketch, "sketch"), "head.sketch")
    ) / size(union_sketch)
    cluster_id = F.max(when(jaccard >= _LEAST_RESEMBLANCE, struct("n", "head.digest")))[
        "digest"
    ]
    members = (
        lookup_join(candidates, buckets, ["toxic", "shingle"])
        .groupBy("toxic", "digest", "n_rows")
        .agg(coalesce(cluster_id, "digest").alias("family"))
    )
    weights = members.groupBy("toxic", "family").agg(
        floor(_FIXED_POINT_SCALE / F.sum("n_rows")).alias("parts")
    )
    return members.join(weights, ["toxic", "family"]).select("toxic", "digest", "parts")


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each token's weighted document frequency per class. Repeats within a text count only once."""
    for chunk in pieces(batches, "tokens"):
        distinct = pa.array(
            [list(set(text.split())) for text in chunk["tokens"].to_pylist()],
            pa.list_(pa.string()),
        )
        encoded = distinct.flatten().dictionary_encode()
        weights, toxic, sizes = (
            chunk["parts"].to_numpy(),
            chunk["toxic"].to_numpy(),
            distinct.value_lengths().to_numpy(),
        )
        in_toxic, in_clean = (
            np.bincount(
                encoded.indices.to_numpy(), np.repeat(weights * class_mask, sizes)
            ).astype(np.int64)
            for class_mask in (toxic, 1 - toxic)
        )
        yield pa.record_batch(
            {"token": encoded.dictionary, "in_toxic": in_toxic, "in_clean": in_clean}
        )


def _token_weight(n_toxic: float, n_clean: float, base_rate: float) -> float:
    """Return a token's log-odds, shrunk according to the posterior probability that it indicates toxicity.

    ``base_rate`` is the fraction of all token occurrences that are in toxic text.
    """
    n_toxic = max(n_toxic, 0)
    n_clean = max(n_clean, 0)
    token_rate = (n_toxic + _PRIOR_COUNT * base_rate) / (
        n_toxic + n_clean + _PRIOR_COUNT
    )
    odds_ratio = token_rate / (1 - token_rate) / (base_rate / (1 - base_rate))
    # Likelihood ratio of the alternative hypothesis (the token occurs mostly in toxic text) to the null (it's neutral).
    alt_rate = max(token_rate, (1 + base_rate) / 2)
    log_ratio = n_toxic * math.log(alt_rate / base_rate) + n_clean * math.log(
        (1 - alt_rate) / (1 - base_rate)
    )
    posterior = 0.5 + 0.5 * math.tanh((log_ratio + math.log(_PRIOR_ODDS)) / 2)
    weight = math.log(1 - posterior + posterior * odds_ratio)
    return weight if weight >= _MIN_WEIGHT else 0.0


@dataclass(frozen=True)
class _TokenStats:
    """Toxic and clean counts for the tokens and stems that are candidates for the lexicon."""

    share: float
    tokens: _Counts
    stems: _Counts
    sure: frozenset[str]

    def lexicon(self) -> Lexicon:
        """Build the lexicon from all training examples."""
        return Lexicon(
            *(
                self._weights(counts, dict.fromkeys(counts, 0), 0)
                for counts in (self.tokens, self.stems)
            )
        )

    def lexicon_without(self, example: set[str], label: int) -> Lexicon:
        """Build a leave-one-out lexicon for this example's tokens, excluding its own counts."""
        tokens = Counter(token for token in example if token in self.tokens)
        stems = Counter(
            t[:_STEM_LENGTH]
            for t in example - self.sure
            if t[:_STEM_LENGTH] in self.stems and len(t) > _STEM_LENGTH
        )
        return Lexicon(
            self._weights(self.tokens, tokens, label),
            self._weights(self.stems, stems, label),
        )

    def _weights(
        self, counts: _Counts, held_out: dict[str, int], label: int
    ) -> dict[str, float]:
        weights = {
            term: _token_weight(
                counts[term][0] - n * label,
                counts[term][1] - n * (1 - label),
                self.share,
            )
            for term, n in held_out.items()
        }
        return {term: weight for term, weight in weights.items() if weight}


def _collect_token_stats(counts: DataFrame) -> _TokenStats:
    n_toxic, n_clean = counts.agg(F.sum("in_toxic"), F.sum("in_clean")).first()
    if not n_toxic or not n_clean:
        return _TokenStats(0.5, {}, {}, frozenset())
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic = col("in_toxic")
    clean = col("in_clean")

    def filter_by_weight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count_pairs = zip(
                batch["in_toxic"].to_pylist(), batch["in_clean"].to_pylist()
            )
            # Subtract one clean occurrence: the most that leaving out an example can raise a token's weight.
            yield batch.filter(
                pa.array(
                    [_token_weight(a, b - 1, base_rate) > 0 for a, b in count_pairs],
                    pa.bool_(),
                )
            )

    def collect_candidates(df: DataFrame) -> _Counts:
        overrepresented = df.filter((toxic > 1) & (toxic > base_rate * (toxic + clean)))
        return {
            term: (a, b)
            for term, a, b in overrepresented.mapInArrow(
                filter_by_weight, df.schema
            ).collect()
        }

    tokens = collect_candidates(counts)
    confident = frozenset(
        token
        for token, pair in tokens.items()
        if _token_weight(*pair, base_rate) >= _CONFIDENT_WEIGHT
    )
    confident_df = counts.sparkSession.createDataFrame(
        pa.table({"token": pa.array(sorted(confident), pa.string())})
    )
    stem_counts = (
        counts.filter(length("token") > _STEM_LENGTH)
        .join(broadcast(confident_df), "token", "left_anti")
        .groupBy(substring("token", 1, _STEM_LENGTH).alias("token"))
        .agg(F.sum(toxic).alias("in_toxic"), F.sum(clean).alias("in_clean"))
    )
    return _TokenStats(base_rate, tokens, collect_candidates(stem_counts), confident)


def _leave_one_out_scores(examples: DataFrame, token_stats: _TokenStats) -> DataFrame:
    """Score each example's segments with weights learned from the other examples, as if it were unseen text."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches, "tokens"):
            n_tokens, scores = [], []
            for label, text in zip(
                chunk["toxic"].to_pylist(), chunk["tokens"].to_pylist()
            ):
                n_tokens.append(len(tokens := text.split()))
                scores.append(
                    [
                        score
                        for *_, score in token_stats.lexicon_without(
                            set(tokens), label
                        ).segments(tokens)
                    ]
                )
            score_columns = {
                "n_tokens": n_tokens,
                "scores": pa.array(scores, pa.list_(pa.float64())),
            }
            yield pa.record_batch(
                {"toxic": chunk["toxic"], "parts": chunk["parts"], **score_columns}
            )

    return examples.mapInArrow(
        score_batches, "toxic int, parts long, n_tokens long, scores array<double>"
    )


def _calibrate_model(model: ToxicityModel, loo_scores: DataFrame) -> ToxicityModel:
    """Fit the tail of the clean segment scores (peaks over threshold), then regress the label on the evidence."""
    total_score = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    weight = col("parts") / _FIXED_POINT_SCALE
    totals = (
        F.sum(weight * value)
        for value in (col("n_tokens"), size("scores"), total_score)
    )
    n_tokens, n_segments, score_sum = (
        value or 0
        for value in loo_scores.filter(col("toxic") == 0).agg(*totals).first()
    )
    # Add one pseudo-segment of score 1 so that both parameters are defined when the clean text has no segments.
    model = replace(
        model,
        rate=(n_segments + 1) / (n_tokens + 1),
        decay=(n_segments + 1) / (score_sum + 1),
    )

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = list(
                map(
                    model.evidence,
                    batch["scores"].to_pylist(),
                    batch["n_tokens"].to_pylist(),
                )
            )
            yield pa.record_batch(
                {
                    "toxic": batch["toxic"],
                    "parts": batch["parts"],
                    "evidence": np.round(evidence, 2),
                }
            )

    evidence_df = loo_scores.mapInArrow(
        compute_evidence, "toxic int, parts long, evidence double"
    )
    histogram = evidence_df.groupBy("toxic", "evidence").agg(F.sum(weight))
    intercept, slope = _fit_logistic_regression(
        *np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic_regression(
    labels: np.ndarray, evidence: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope. A weak L2 penalty keeps them finite if classes are separable or one is absent."""
    design = np.stack([np.ones_like(evidence), evidence])
    coefficients = np.zeros(2)
    l2_penalty = 0.1
    for _ in range(200):
        fitted = 0.5 + 0.5 * np.tanh(coefficients @ design / 2)
        gradient = design @ (counts * (labels - fitted)) - l2_penalty * coefficients
        hessian = (
            design * counts * fitted * (1 - fitted)
        ) @ design.T + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(0.0, float(coefficients[1]))
