"""A sentence-level toxicity classifier that scores a text by its most toxic sentence.

Labels may be given for single sentences or for whole texts. Every sentence of a clean text is a
clean example. A toxic text has at least one toxic sentence, so training alternates between fitting
the SVM and labelling the sentences that it scores highest (Andrews et al., "Support Vector
Machines for Multiple-Instance Learning", 2002).
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from profitloom.llm.batches import lengths_to_offsets, run_starts
from profitloom.llm.string_kernel import SubsequenceKernel, fit_svm

# Longer sentences and words are split into chunks.
_MAX_SENTENCE_WORDS = 12
_MAX_WORD_LENGTH = 24
# Clean sentences have margins <= -1. Margins over halfway to the boundary count toward toxicity.
_SLACK = 0.5
_RIDGE_PENALTY = 0.05
_NUM_OBFUSCATED_SAMPLES = 300
_SENTENCES_PER_BATCH = 1024
_UNKNOWN_SENTENCES = 300


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return whitespace-delimited tokens and each text's start offset. Newlines act as periods."""
    tokens = pc.ascii_split_whitespace(pc.replace_substring(texts, "\n", ". "))
    return tokens.flatten().dictionary_encode(), tokens.offsets.to_numpy().copy()


def _parse_tokens(tokens: pa.Array) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
    """Return the vocabulary, each token's word indices, and whether each token ends a sentence."""
    letters = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")
    is_too_long = pc.greater(pc.utf8_length(letters), _MAX_WORD_LENGTH)
    chunked = pc.replace_substring_regex(
        letters.filter(is_too_long), f".{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    parts = pc.split_pattern(pc.replace_with_mask(letters, is_too_long, chunked), " ")
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    offsets = pa.array(lengths_to_offsets(is_word)[parts.offsets], pa.int32())
    return (
        words.dictionary.to_numpy(zero_copy_only=False).astype(f"U{_MAX_WORD_LENGTH}"),
        pa.ListArray.from_arrays(offsets, words.indices),
        pc.match_substring_regex(tokens, r"[.!?]$").to_numpy(zero_copy_only=False),
    )


def _mark_sentence_starts(segment_ids: np.ndarray) -> np.ndarray:
    """Flag the words that start a sentence, given each word's punctuation-delimited segment id."""
    starts = run_starts(segment_ids).astype(np.int32)
    segment_offsets = np.repeat(starts, np.diff(starts, append=len(segment_ids)))
    return (
        np.arange(len(segment_ids), dtype=np.int32) - segment_offsets
    ) % _MAX_SENTENCE_WORDS == 0


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate the pairs formed by two arrays of 32-bit indices."""
    packed = np.stack([minor, major], axis=1, dtype="<i4").view("<i8").ravel()
    packed.sort()
    minor, major = packed[run_starts(packed)].view("<i4").reshape(-1, 2).T
    return major, minor


class Sentences:
    """Texts split into sentences and words. A word is the lowercased letters of a token.

    ``words`` is the vocabulary. ``word`` and ``sentence`` hold each occurrence's word and sentence
    index, and ``text`` holds each sentence's text index.
    """

    def __init__(self, texts: pa.Array) -> None:
        tokens, text_starts = _tokenize(texts)
        self.words, word_ids_lookup, ends_segment = _parse_tokens(tokens.dictionary)
        starts_segment = np.append(True, ends_segment[tokens.indices])
        starts_segment[text_starts] = True
        word_ids = word_ids_lookup.take(tokens.indices)
        token_positions = np.repeat(
            np.arange(len(tokens), dtype=np.int32), word_ids.value_lengths()
        )
        starts_sentence = _mark_sentence_starts(
            np.cumsum(starts_segment, dtype=np.int32)[token_positions]
        )
        self.text = (
            np.searchsorted(text_starts, token_positions[starts_sentence], side="right")
            - 1
        )
        self._texts = len(texts)
        # Deduplicate words per sentence so that repeating a harmless word can't inflate the margin.
        sentence_ids = np.cumsum(starts_sentence, dtype=np.int32) - 1
        self.sentence, self.word = _distinct_pairs(
            sentence_ids, word_ids.flatten().to_numpy()
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum the word values in each sentence."""
        return np.bincount(self.sentence, word_values[self.word], len(self.text))

    def worst(self, sentence_values: np.ndarray) -> np.ndarray:
        """Return each text's maximum sentence value, or negative infinity if it has no words."""
        maxima = np.full(self._texts, -np.inf)
        np.maximum.at(maxima, self.text, sentence_values)
        return maxima

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Compute per-text features: max margin, and total and per-word excess over ``-_SLACK``."""
        excess = np.bincount(self.text, (margins + _SLACK).clip(min=0), self._texts)
        word_counts = np.bincount(self.text[self.sentence], minlength=self._texts)
        density = 100 * excess / (word_counts + 100)
        max_margins = self.worst(margins).clip(-1, 1)
        return np.column_stack([max_margins, np.log1p(excess), np.sqrt(density)])

    def has_words(self) -> np.ndarray:
        """Return whether each text contains at least one word."""
        return np.bincount(self.text, minlength=self._texts) > 0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for model size and training."""

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 768
    sentences_per_class: int = 3000
    passes: int = 3
    cost: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """Landmark words, their coefficients, and the sigmoid that maps margins to probabilities."""

    kernel: SubsequenceKernel
    landmarks: np.ndarray
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return self.kernel.apply(
            self.kernel.fold(self.landmarks, self.coefficients), words
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 if it has no words."""
        sentences = Sentences(texts)
        features = sentences.evidence(
            sentences.sums(self.word_scores(sentences.words)) + self.bias
        )
        log_odds = features @ self.calibration[1:] + self.calibration[0]
        return sentences.has_words() * _sigmoid(log_odds)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _fit_platt_scaling(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a sigmoid's intercept and slopes to smoothed labels."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):
        probs = _sigmoid(inputs @ weights)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + _RIDGE_PENALTY * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + _RIDGE_PENALTY * weights
        )
    return weights


def _top_k_indices(values: np.ndarray, mask: np.ndarray, k: int) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _count_document_frequencies(
    sentences: Sentences, text_mask: np.ndarray
) -> np.ndarray:
    """Count how many of the texts selected by ``text_mask`` contain each word."""
    text_ids = sentences.text.astype(np.int32)[sentences.sentence]
    _, word_ids = _distinct_pairs(
        text_ids[text_mask[text_ids]], sentences.word[text_mask[text_ids]]
    )
    return np.bincount(word_ids, minlength=len(sentences.words))


def _estimate_toxicity_priors(
    words: np.ndarray, toxic_freq: np.ndarray, clean_freq: np.ndarray
) -> np.ndarray:
    """Estimate each word's initial score from its character n-grams' toxic-to-clean log odds."""
    ngram_kernel = SubsequenceKernel(order=4, max_gap=0)
    expected = ngram_kernel.fold(
        words, clean_freq * toxic_freq.sum() / clean_freq.sum()
    )
    log_odds = np.log((ngram_kernel.fold(words, toxic_freq) + 1) / (expected + 1))
    return ngram_kernel.apply(log_odds, words)


def _choose_landmarks(
    priors: np.ndarray, toxic_freq: np.ndarray, clean_freq: np.ndarray, count: int
) -> np.ndarray:
    """Select likely insults, the clean words most similar to them, and the most frequent words."""
    insults = _top_k_indices(
        priors * np.sqrt(toxic_freq), toxic_freq > clean_freq, count // 3 + 1
    )
    hard_negatives = _top_k_indices(priors, clean_freq > 0, count // 3)
    most_frequent = _top_k_indices(clean_freq, clean_freq > 0, count // 3 + 1)
    return np.unique(np.concatenate([insults, hard_negatives, most_frequent]))


def _compute_sentence_kernels(
    sentences: Sentences,
    sentence_mask: np.ndarray,
    kernel: SubsequenceKernel,
    landmarks: np.ndarray,
) -> np.ndarray:
    """Compute the kernel matrix between the selected sentences and the landmarks."""
    word_mask = sentence_mask[sentences.sentence]
    words_by_sentence = np.split(
        sentences.word[word_mask], run_starts(sentences.sentence[word_mask])[1:]
    )
    kernels = np.zeros((len(words_by_sentence), len(landmarks)), np.float32)
    for start in range(0, len(words_by_sentence), _SENTENCES_PER_BATCH):
        batch = words_by_sentence[start : start + _SENTENCES_PER_BATCH]
        unique_word_ids = np.unique(np.concatenate(batch))
        word_kernels = kernel.matrix(sentences.words[unique_word_ids], landmarks)
        for row, word_ids in enumerate(batch, start):
            kernels[row] = word_kernels[np.searchsorted(unique_word_ids, word_ids)].sum(
                axis=0
            )
    return kernels


def _select_toxic_sentences(
    sentences: Sentences, margins: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Select the sentences of toxic texts that score higher than most clean texts.

    The threshold is lower for a text's highest-scoring sentence. A toxic text with no sentence
    above the threshold is probably mislabelled and is skipped, unless no text has one.
    """
    max_margins = sentences.worst(margins)
    clean_p90, clean_p99 = np.quantile(
        max_margins[~is_toxic & sentences.has_words()], [0.9, 0.99]
    )
    is_top_sentence = is_toxic[sentences.text] & (
        margins == max_margins[sentences.text]
    )
    toxic_mask = is_toxic[sentences.text] & (
        margins > np.where(is_top_sentence, clean_p90, clean_p99)
    )
    return toxic_mask if toxic_mask.any() else is_top_sentence


def _generate_obfuscated_insults(
    insults: np.ndarray, frequency: np.ndarray, alphabet: str
) -> np.ndarray:
    """Sample insults weighted by frequency and insert a random letter into each."""
    if not len(insults):
        return insults
    rng = np.random.default_rng(0)
    sampled = rng.choice(
        insults, _NUM_OBFUSCATED_SAMPLES, p=frequency / frequency.sum()
    ).tolist()
    positions = (rng.integers(1, max(2, len(word))) for word in sampled)
    letters = rng.choice(list(alphabet), _NUM_OBFUSCATED_SAMPLES)
    return np.array(
        [
            word[:pos] + letter + word[pos:]
            for word, pos, letter in zip(sampled, positions, letters)
        ]
    )


def fit(
    texts: pa.Array, is_toxic: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on texts and their Boolean labels.

    If either class has no words, the model is constant: every text with words scores the smoothed
    fraction of toxic examples, which is about 0 if there are none.
    """
    sentences = Sentences(texts)
    kernel = config.kernel
    limit = config.sentences_per_class
    pa.default_memory_pool().release_unused()
    in_toxic_text = is_toxic[sentences.text]
    if in_toxic_text.all() or not in_toxic_text.any():
        prior_log_odds = np.log((is_toxic.sum() + 0.01) / ((~is_toxic).sum() + 1))
        calibration = np.array([prior_log_odds, 0, 0, 0])
        return ToxicityModel(kernel, sentences.words[:0], np.zeros(0), 0.0, calibration)

    toxic_freq = _count_document_frequencies(sentences, is_toxic)
    clean_freq = _count_document_frequencies(sentences, ~is_toxic)
    word_priors = _estimate_toxicity_priors(sentences.words, toxic_freq, clean_freq)
    landmark_ids = _choose_landmarks(
        word_priors, toxic_freq, clean_freq, config.landmarks
    )
    landmarks = sentences.words[landmark_ids]
    nystrom_map = kernel.nystrom_map(landmarks).astype(np.float32)

    random_keys = np.random.default_rng(0).random(len(sentences.text))
    margins = np.maximum.reduceat(
        word_priors[sentences.word], run_starts(sentences.sentence)
    )
    clean_mask = np.zeros(len(margins), bool)
    clean_mask[_top_k_indices(random_keys, ~in_toxic_text, limit)] = True
    alphabet = "".join(sorted(set("".join(landmarks))))
    obfuscated = landmarks[:0]
    for _ in range(config.passes):
        toxic_mask = _select_toxic_sentences(sentences, margins, is_toxic)
        clean_mask[_top_k_indices(margins, ~in_toxic_text, limit // 2)] = True
        train_mask = clean_mask.copy()
        train_mask[_top_k_indices(random_keys, toxic_mask, limit)] = True

        kernels = _compute_sentence_kernels(sentences, train_mask, kernel, landmarks)
        # Sentences unlike any landmark (e.g. in an unseen language) must be classified as clean.
        unknown = np.zeros((_UNKNOWN_SENTENCES, len(landmarks)), np.float32)
        features = (
            np.vstack([kernels, kernel.matrix(obfuscated, landmarks), unknown])
            @ nystrom_map
        )
        is_clean = np.concatenate(
            [clean_mask[train_mask], [False] * len(obfuscated), [True] * len(unknown)]
        )
        weights, bias = fit_svm(features, np.where(is_clean, -1.0, 1.0), config.cost)
        model = ToxicityModel(
            kernel, landmarks, nystrom_map @ weights, bias, np.zeros(4)
        )
        word_scores = model.word_scores(sentences.words)
        margins = sentences.sums(word_scores) + bias
        # Obfuscate words that are toxic on their own to add as one-word sentences in the next pass.
        is_toxic_word = (
            (word_scores + bias > 0.5) & (toxic_freq > 2) & (clean_freq == 0)
        )
        obfuscated = _generate_obfuscated_insults(
            sentences.words[is_toxic_word], toxic_freq[is_toxic_word], alphabet
        )
    has_words = sentences.has_words()
    calibration = _fit_platt_scaling(
        sentences.evidence(margins)[has_words], is_toxic[has_words]
    )
    return replace(model, calibration=calibration)
