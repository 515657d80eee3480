"""Language-independent surface features of text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.arrays import run_start_mask, flatten_bytes, split_words

PUNCTUATION = ".,;:'\"()-"
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "punctuation": PUNCTUATION,
    "exclamations": "!?",
    "symbols": "".join(sorted(set(string.punctuation) - set(PUNCTUATION + "!?"))),
    "line_breaks": "\n",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "letterless_words",
    "sentence_ends",
    "stutters",
    "repeated_pairs",
)
FEATURES = (*BYTE_CLASSES, *WORD_FEATURES, "brevity")

SHORT_WORD, LONG_WORD = 3, 20
# Smoothing terms for the ratio denominators, so one unusual word doesn't give a very short text extreme values.
EXTRA_WORDS, EXTRA_BYTES = 5, 30


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of ``FEATURES`` per text, with values in [0, 1], and a mask of the texts that contain words."""
    words, word_counts = split_words(texts)
    brevity = 1 / np.sqrt(word_counts + 1)
    return (
        np.column_stack(
            [
                _compute_byte_ratios(texts),
                _compute_word_ratios(words, word_counts),
                brevity,
            ]
        ),
        word_counts > 0,
    )


def _compute_byte_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    num_classes = len(BYTE_CLASSES) + 1
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(BYTE_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    sizes = np.diff(offsets)
    bin_ids = (
        np.repeat(np.arange(len(texts)) * num_classes, sizes) + byte_to_class[data]
    )
    counts = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts[:, 1:] / (sizes[:, None] + EXTRA_BYTES)


def _compute_word_ratios(
    words: pa.DictionaryArray, word_counts: np.ndarray
) -> np.ndarray:
    word_ids = words.indices.to_numpy().astype(np.int64)
    vocabulary = words.dictionary
    text_ids = np.repeat(np.arange(len(word_counts)), word_counts)
    lengths = pc.utf8_length(vocabulary).to_numpy()
    feature_masks = (
        lengths <= SHORT_WORD,
        lengths >= LONG_WORD,
        ~pc.match_substring_regex(vocabulary, r"\pL").to_numpy(False),
        pc.ends_with(vocabulary, ".").to_numpy(False),
    )
    same_text = text_ids[1:] == text_ids[:-1]
    base = max(len(vocabulary), 1)
    bigram_keys = np.sort(
        ((text_ids[1:] * base + word_ids[:-1]) * base + word_ids[1:])[same_text]
    )
    text_ids_by_feature = (
        *(text_ids[mask[word_ids]] for mask in feature_masks),
        text_ids[1:][same_text & (word_ids[1:] == word_ids[:-1])],
        bigram_keys[~run_start_mask(bigram_keys)] // base**2,
    )
    return np.column_stack(
        [
            np.bincount(ids, minlength=len(word_counts)) / (word_counts + EXTRA_WORDS)
            for ids in text_ids_by_feature
        ]
    )
