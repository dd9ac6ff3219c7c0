"""Language identification with unigram language models, marginalised over all segmentations.

Each language assigns a probability to every subword piece in a fixed, public vocabulary. A word can be segmented into
pieces in many ways; its likelihood is the sum over all segmentations, computed in one pass by the forward algorithm.
The probabilities are trained with expectation maximisation (Kudo, "Subword Regularization", ACL 2018). Pieces never
cross word boundaries, so a task scores each distinct word once, in vectorised batches of words of similar length.
A word is a maximal run of letters with no length limit; the forward sums are rescaled periodically to avoid underflow.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, xxhash64

from tallyhouse.llm.texts import (
    map_texts,
    offsets_and_bytes,
    pieces,
    quoted,
    release_memory,
    run_sums,
)
from tallyhouse.sources.workspace import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512

# Rescaling interval in bytes. Smoothing bounds probabilities from below, so the forward sums can't underflow sooner.
_STRIDE = 16
_SMOOTHING = 1e-3
# Prior odds that a text is in none of the model's languages. Such text is modelled as uniform over the pieces.
_UNKNOWN_LANGUAGE_ODDS = 1e-3
_WORD_START = ord(" ")
# Pads words to a common length. This byte never occurs in a word or a multi-byte piece.
_PADDING = 0
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else _WORD_START for byte in range(256)],
    np.uint8,
)
_CELLS_PER_BATCH = 2**17


class PieceTrie:
    """A byte-level trie of the vocabulary pieces. Node 0 is the dead state and node 1 is the root."""

    def __init__(self, vocabulary: Sequence[bytes]):
        node_ids = {b"": 1}
        for piece in vocabulary:
            for end in range(1, len(piece) + 1):
                node_ids.setdefault(piece[:end], len(node_ids) + 1)
        self.n_nodes = len(node_ids) + 1
        self.piece_nodes = np.array([node_ids[piece] for piece in vocabulary])
        # Transition table indices, ordered by target node ID starting at 2.
        self._steps = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in node_ids if prefix]
        )

    def transitions(self) -> np.ndarray:
        """Return the next-node table, indexed by ``node * 256 + byte``. Built on demand because it is mostly zeros."""
        table = np.zeros(self.n_nodes * 256, np.min_scalar_type(self.n_nodes))
        table[self._steps] = np.arange(2, self.n_nodes)
        return table


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models over a shared vocabulary.

    ``probabilities[node, language]`` is the probability of the piece ending at that trie node, or 0 if there is none.
    """

    languages: list[str]
    log_priors: np.ndarray
    trie: PieceTrie
    probabilities: np.ndarray


def read_vocabulary(path: str) -> list[bytes]:
    """Return the lower-cased alphabetic pieces of a SentencePiece model, plus all single bytes.

    A leading space marks the start of a word. The model's own scores and merges are not used.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    normalised = (
        model.id_to_piece(i).replace("▁", " ").lower()
        for i in range(model.get_piece_size())
    )
    word_pieces = {
        piece.encode() for piece in normalised if piece.removeprefix(" ").isalpha()
    }
    return sorted(word_pieces | {bytes([byte]) for byte in range(256)})


def train_language_model(
    examples: DataFrame,
    vocabulary: Sequence[bytes],
    text: str = "text",
    label: str = "lang",
    doc_id: str = "doc_id",
    max_examples_per_language: int = 4000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the rows that have a text and a ``label`` other than null or ``und``.

    Languages with more than ``max_examples_per_language`` rows are downsampled to about that many by hashing
    ``doc_id``. Sampled rows are not deduplicated. If there are no examples, the model has no languages.
    """
    labelled = examples.select(
        quoted(label).alias("lang"),
        quoted(text).alias("text"),
        quoted(doc_id).alias("id"),
    )
    labelled = labelled.filter(col("lang") != UNDETERMINED)
    row_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values; it must name languages."
        )
    languages = sorted(row_counts)
    trie = PieceTrie(vocabulary)
    if not languages:
        return LanguageModel([], np.zeros(0), trie, np.zeros((trie.n_nodes, 0)))

    n_rows = np.array([row_counts[language] for language in languages])
    language_id = array_position(lit(languages), col("lang")).cast("int") - 1
    uniform_hash = xxhash64(lit("language"), "id") / 2.0**64 + 0.5
    sample = labelled.filter(
        uniform_hash
        <= get(lit((max_examples_per_language / n_rows).tolist()), language_id)
    )
    partial_counts = sample.select(language_id.alias("language"), "text").mapInArrow(
        _count_words, "language int, word binary, n long"
    )
    probabilities = _normalise_counts(trie, np.ones((trie.n_nodes, len(languages))))
    with Scratch(examples.sparkSession, "language-words") as scratch:
        word_counts = scratch.save(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            probabilities = _normalise_counts(
                trie, _expected_counts(word_counts, trie, probabilities)
            )
    return LanguageModel(languages, np.log(n_rows / n_rows.sum()), trie, probabilities)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred`` and its posterior probability ``score``, using each full text.

    The posterior includes an unknown-language class, so text in an unseen script scores near 0.
    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Duplicate rows are preserved, and output columns replace ``keep`` columns
    of the same name. Empty input gives empty output. Time and memory are linear in text length, even for a single word.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    unknown_probs = _normalise_counts(model.trie, np.ones((model.trie.n_nodes, 1)))
    log_priors = np.append(model.log_priors, np.log(_UNKNOWN_LANGUAGE_ODDS))
    # Populated lazily on each task's first batch, so the large table isn't serialised with the closure.
    transitions_cache = []

    def predict_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        if not model.languages:
            return {
                "lang_pred": labels.repeat(len(texts)),
                "score": np.zeros(len(texts)),
            }
        if not transitions_cache:
            transitions_cache.append(model.trie.transitions())
        words, word_ids, n_words = split_words(texts)
        word_scores = log_likelihoods(
            words, transitions_cache[0], np.hstack([model.probabilities, unknown_probs])
        )
        log_joint = (
            np.stack(
                [run_sums(column[word_ids], n_words) for column in word_scores.T],
                axis=1,
            )
            + log_priors
        )
        known = log_joint[:, :-1]
        posterior = np.exp(
            known.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
        ).clip(max=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": labels[np.where(has_letter, known.argmax(axis=1), -1)],
            "score": posterior * has_letter,
        }

    return map_texts(docs, text, keep, predict_batch, "lang_pred string, score double")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased words, each occurrence's index into them, and the word count of each text.

    Every non-letter ASCII character is a word delimiter.
    """
    offsets, data = offsets_and_bytes(pc.utf8_lower(texts))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(_LETTERS_ONLY[data])]
    tokens = pc.ascii_split_whitespace(
        pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    )
    encoded = tokens.flatten().dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy(),
        tokens.value_lengths().to_numpy(),
    )


def log_likelihoods(
    words: pa.Array, transitions: np.ndarray, probabilities: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood of each word in each language, marginalised over all segmentations."""
    result = np.zeros((len(words), probabilities.shape[1]))
    probabilities = _add_padding(probabilities, transitions)
    for word_ids, byte_matrix in _batch_words_by_length(words, probabilities.shape[1]):
        [(alpha, log_scale)] = deque(
            _forward_pass(_build_lattice(byte_matrix, transitions), probabilities),
            maxlen=1,
        )
        result[word_ids] = np.log(alpha[0]) + log_scale
    return result


def _add_padding(probabilities: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    padded = probabilities.copy()
    padded[transitions[256 + _PADDING]] = 1
    return padded


def _batch_words_by_length(
    words: pa.Array, n_languages: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar-length words as word indices and a padded byte matrix.

    Each matrix column holds one word, prefixed with the word-start marker.
    """
    offsets, data = offsets_and_bytes(words)
    lengths = np.diff(offsets)
    bucket_widths = 1 << (np.frexp(lengths)[1] - 3).clip(min=0)
    padded_lengths = -(-lengths // bucket_widths) * bucket_widths
    for length in np.unique(padded_lengths[lengths > 0]):
        bucket, pos = (
            np.flatnonzero(padded_lengths == length),
            np.arange(length)[:, None],
        )
        batch_size = max(1, _CELLS_PER_BATCH // max(length, _STRIDE * n_languages))
        for ids in (
            bucket[start : start + batch_size]
            for start in range(0, len(bucket), batch_size)
        ):
            byte_matrix = np.full((length + 1, len(ids)), _WORD_START, np.int32)
            byte_matrix[1:] = np.where(
                pos < lengths[ids], data.take(offsets[ids] + pos, mode="clip"), _PADDING
            )
            yield ids, byte_matrix


def _build_lattice(
    byte_matrix: np.ndarray, transitions: np.ndarray
) -> list[np.ndarray]:
    """Build the segmentation lattice for a batch of words.

    ``lattice[size - 1][start, word]`` is the trie node reached by ``size`` bytes from ``start``, or the dead state.
    """
    nodes = np.ones(byte_matrix.shape, np.int32)
    lattice = []
    for depth in range(len(byte_matrix)):
        nodes = transitions[
            nodes[: len(byte_matrix) - depth] * np.int32(256) + byte_matrix[depth:]
        ]
        if not nodes.any():
            break
        lattice.append(nodes)
    return lattice


def _forward_pass(
    lattice: list[np.ndarray], probabilities: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run the scaled forward algorithm, yielding ``(alpha, log_scale)`` for one stride of positions at a time.

    ``alpha[end, word, language]`` is the total probability of all segmentations of a word up to ``end``, divided by
    ``exp(log_scale)``. The last item yielded holds only the end-of-word position.
    """
    (length, n_words), max_piece_len = lattice[0].shape, len(lattice)
    carry = np.ones((1, n_words, probabilities.shape[1]))
    log_scale = np.zeros(carry.shape[1:])
    for offset in range(0, length, _STRIDE):
        n_starts = min(_STRIDE, length - offset)
        alpha = np.zeros((n_starts + max_piece_len, *log_scale.shape))
        nodes = np.zeros((n_starts, max_piece_len, n_words), np.intp)
        alpha[: len(carry)] = carry
        for depth, layer in enumerate(lattice):
            nodes[: max(0, len(layer) - offset), depth] = layer[
                offset : offset + n_starts
            ]
        for start in range(n_starts):
            outgoing = nodes[start, : length - offset - start]
            alpha[start + 1 : start + 1 + len(outgoing)] += alpha[
                start
            ] * probabilities.take(outgoing, axis=0)
        yield alpha[:n_starts], log_scale
        scale = alpha[n_starts:].max(axis=0)
        carry = alpha[n_starts:] / scale
        log_scale = log_scale + np.log(scale)
    yield carry[:1], log_scale


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, "text"):
        for language in pc.unique(chunk["language"]).to_pylist():
            texts = (
                chunk["text"].filter(pc.equal(chunk["language"], language)).drop_null()
            )
            words, word_ids, _ = split_words(texts)
            counts = np.bincount(word_ids, minlength=len(words))
            language_ids = np.full(len(words), language, np.int32)
            yield pa.record_batch(
                {"language": language_ids, "word": words.cast(pa.binary()), "n": counts}
            )


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, probabilities: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts per language (the E-step). Only this fixed-size table is collected."""

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transitions = trie.transitions()
        expected = np.zeros(probabilities.shape)
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                rows = batch.filter(pc.equal(batch["language"], language))
                # Log-scale the counts so that heavily duplicated text doesn't dominate its language's model.
                weights = np.log1p(rows["n"].to_numpy())
                expected[:, language] += _forward_backward(
                    rows["word"], weights, transitions, probabilities[:, [language]]
                )
        release_memory()
        nonzero = np.flatnonzero(expected)
        yield pa.record_batch({"cell": nonzero, "uses": expected.ravel()[nonzero]})

    totals = (
        word_counts.mapInArrow(e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
    )
    table = totals.toArrow()
    counts = np.zeros(probabilities.size)
    counts[table["cell"].to_numpy()] = table["uses"].to_numpy()
    return counts.reshape(probabilities.shape)


def _forward_backward(
    words: pa.Array,
    weights: np.ndarray,
    transitions: np.ndarray,
    probabilities: np.ndarray,
) -> np.ndarray:
    """Run forward-backward for one language and return each trie node's expected count over the weighted words."""
    counts = np.zeros(len(probabilities))
    padded = _add_padding(probabilities, transitions)

    def log_forward(lattice: list[np.ndarray]) -> np.ndarray:
        return np.concatenate(
            [
                np.log(alpha) + log_scale
                for alpha, log_scale in _forward_pass(lattice, padded)
            ]
        )[:, :, 0]

    with np.errstate(divide="ignore"):
        log_probabilities = np.log(padded[:, 0])
        for word_ids, byte_matrix in _batch_words_by_length(words, n_languages=1):
            lattice = _build_lattice(byte_matrix, transitions)
            forward, backward = (
                log_forward(lattice),
                log_forward([layer[::-1] for layer in lattice])[::-1],
            )
            for size, nodes in enumerate(lattice, start=1):
                posteriors = np.exp(
                    forward[:-size]
                    + log_probabilities[nodes]
                    + backward[size:]
                    - forward[-1]
                )
                counts += np.bincount(
                    nodes.ravel(), (posteriors * weights[word_ids]).ravel(), len(counts)
                )
    counts[transitions[256 + _PADDING]] = 0
    return counts


def _normalise_counts(trie: PieceTrie, counts: np.ndarray) -> np.ndarray:
    """Convert counts to per-language probabilities, smoothed with a uniform distribution over all pieces."""
    piece_counts = counts[trie.piece_nodes] + 1e-12
    probabilities = np.zeros(counts.shape)
    probabilities[trie.piece_nodes] = (
        1 - _SMOOTHING
    ) * piece_counts / piece_counts.sum(axis=0) + _SMOOTHING / len(piece_counts)
    return probabilities
