"""A language classifier that applies a linear softmax layer to averaged embeddings of hashed subwords.

The design follows Joulin et al., "Bag of tricks for efficient text classification" (2016). Confidence
is calibrated on held-out examples using temperature scaling. The temperature depends on text length,
since an average over three words is less reliable than one over three hundred.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
TRAINING_STEPS = 30_000
LEARNING_RATE = 1.0
# Every nth example of each language is held out for calibration.
CALIBRATION_STRIDE = 5

_CHUNK_CHARS = 1 << 16
_SHORTEST_EXCERPT, _LONGEST_EXCERPT = 12, 768
_EXCERPTS_PER_CALIBRATION = 4_000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


def build_word_char_mask() -> np.ndarray:
    """Build a boolean mask, indexed by code point, that is true for letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def iter_subword_buckets(text: str, word_char_mask: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all character 2- to 4-grams in text order, in chunks of bounded size.

    The text is lowercased, and each run of non-word characters is collapsed to one space.
    """
    for start in range(0, len(text), _CHUNK_CHARS):
        chunk = f" {text[start : start + _CHUNK_CHARS].lower()} "
        code_points = np.frombuffer(chunk.encode("utf-32-le", "replace"), "<u4")
        keep_mask = word_char_mask.take(code_points)
        code_points = np.where(keep_mask, code_points, np.uint32(_SPACE))
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        code_points = np.concatenate(
            [code_points[keep_mask], np.full(MAX_SUBWORD_LENGTH - 2, _SPACE, np.uint32)]
        )
        count = len(code_points) - MAX_SUBWORD_LENGTH + 1
        hashes = code_points[:count] * _HASH_MULTIPLIER
        buckets = np.empty((count, MAX_SUBWORD_LENGTH - 1), np.intp)
        for offset in range(1, MAX_SUBWORD_LENGTH):
            hashes = (
                hashes ^ (hashes >> 15) ^ code_points[offset : offset + count]
            ) * _HASH_MULTIPLIER
            buckets[:, offset - 1] = hashes >> (32 - BUCKET_BITS)
        yield buckets.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size depends on the number of buckets and languages, not on corpus size.

    Logits are scaled by `sharpness` * n / (n + `half_trust`) for a text of n subwords, and by the fraction
    of those subwords `seen` in training, so that an unknown script gets near-chance confidence.
    """

    languages: list[str]
    in_word: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of the full text and its calibrated probability."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        logits, count = self._evidence(iter_subword_buckets(text, self.in_word))
        probs = _softmax(logits * self.sharpness * count / (count + self.half_trust))
        return self.languages[probs.argmax()], float(probs.max())

    def _evidence(self, bucket_chunks: Iterator[np.ndarray]) -> tuple[np.ndarray, int]:
        embedding_sum = np.zeros(EMBEDDING_DIM)
        count = 0
        seen_count = 0
        for buckets in bucket_chunks:
            embedding_sum += np.ones(len(buckets), np.float32) @ self.embeddings.take(
                buckets, axis=0
            )
            count = count + len(buckets)
            seen_count = seen_count + np.count_nonzero(self.seen.take(buckets))
        return embedding_sum / count @ self.output * (seen_count / count), count


def fit(
    labels: Sequence[str],
    examples: Sequence[np.ndarray],
    word_char_mask: np.ndarray,
    seed: int = 0,
) -> LanguageModel:
    """Train and calibrate a model deterministically. Each example must be a non-empty array of subword buckets."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    examples_by_language = [[] for _ in languages]
    for language_idx, example in zip(
        np.searchsorted(np.array(languages, object), np.array(labels, object)), examples
    ):
        examples_by_language[language_idx].append((language_idx, example))
    training_set, calibration_set = [], []
    for group in examples_by_language:
        for position, example in enumerate(group, 1):
            (training_set if position % CALIBRATION_STRIDE else calibration_set).append(
                example
            )
    model = LanguageModel(
        languages,
        word_char_mask,
        embeddings=np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32),
        output=rng.normal(
            0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, len(languages))
        ).astype(np.float32),
        seen=np.zeros(1 << BUCKET_BITS, bool),
    )
    if training_set:
        _run_sgd(model, _sample_excerpts(training_set, TRAINING_STEPS, rng))
    return (
        _calibrate_temperature(
            model, _sample_excerpts(calibration_set, _EXCERPTS_PER_CALIBRATION, rng)
        )
        if calibration_set
        else model
    )


def _sample_excerpts(
    examples: list, min_excerpts: int, rng: np.random.Generator
) -> list[tuple[int, np.ndarray]]:
    """Sample excerpts from every example in shuffled order, with random lengths so short texts are covered too."""
    example_indices = rng.permutation(max(min_excerpts, len(examples))) % len(examples)
    lengths = np.exp(
        rng.uniform(
            np.log(_SHORTEST_EXCERPT), np.log(_LONGEST_EXCERPT), len(example_indices)
        )
    ).astype(int)
    excerpts = []
    for idx, length, start_fraction in zip(
        example_indices.tolist(),
        lengths.tolist(),
        rng.random(len(example_indices)).tolist(),
    ):
        language_idx, buckets = examples[idx]
        start = int(start_fraction * max(len(buckets) - length + 1, 0))
        excerpts.append((language_idx, buckets[start : start + length]))
    return excerpts


def _run_sgd(model: LanguageModel, excerpts: list[tuple[int, np.ndarray]]) -> None:
    """Minimize cross-entropy with SGD, using one excerpt per step and a learning rate that decays linearly to zero."""
    for step, (language_idx, excerpt) in enumerate(excerpts):
        learning_rate = LEARNING_RATE * (1 - step / len(excerpts))
        buckets, counts = np.unique(excerpt, return_counts=True)
        weights = (counts / len(excerpt)).astype(np.float32)
        embeddings = model.embeddings[buckets]
        mean_embedding = weights @ embeddings
        logit_grad = _softmax(mean_embedding @ model.output)
        logit_grad[language_idx] -= 1
        model.embeddings[buckets] = embeddings - np.outer(
            weights, learning_rate * (model.output @ logit_grad)
        )
        model.output[:] -= np.outer(mean_embedding, learning_rate * logit_grad)
        model.seen[buckets] = True


def _calibrate_temperature(
    model: LanguageModel, excerpts: list[tuple[int, np.ndarray]]
) -> LanguageModel:
    """Return the model with temperature parameters grid-searched to maximize the likelihood of the held-out labels."""
    logits, counts = map(
        np.array, zip(*(model._evidence(iter([excerpt])) for _, excerpt in excerpts))
    )
    label_indices = np.arange(len(excerpts)), [
        language_idx for language_idx, _ in excerpts
    ]

    def negative_log_likelihood(params: tuple[float, float]) -> float:
        logit_scale, length_smoothing = params
        probs = _softmax(
            logits * (logit_scale * counts / (counts + length_smoothing))[:, None]
        )
        return -np.log(probs[label_indices] + 1e-4).sum()

    logit_scale, length_smoothing = min(
        product(np.geomspace(0.25, 16, 19), (0, 10, 30, 100, 300)),
        key=negative_log_likelihood,
    )
    return replace(
        model, sharpness=float(logit_scale), half_trust=float(length_smoothing)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
