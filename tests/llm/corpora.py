"""Builders for small test corpora. All texts in these tests are synthetic, including the toxic and low-quality ones."""

import operator
import random
import re
import string
from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tests.support.tables import create_df

INSULTS = ("nitwit", "dunderhead", "blockhead", "numbskull")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "x",
    "naïve 😀 漢字\u00a0\u3000",
    "\x00",
    "y" * 300_000,
)
VECTOR_SHAPES = ("uniform", "clustered", "uneven_lengths", "one_common_vector")
_SYLLABLES = ("ba", "ke", "li", "mo", "ru", "sa", "te", "vi", "zo", "pa", "fe", "gi")


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate approximately `count` random words, grouped into sentences."""
    return " ".join(
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(max(1, count // 10))
    )


def insulting(rng: random.Random, count: int) -> str:
    return f"{prose(rng, count)} {' '.join(rng.sample(INSULTS, 2)).capitalize()}."


def junk(rng: random.Random, count: int) -> str:
    variants = (
        "!! ".join(words(rng, count)).upper(),
        " ### ".join(words(rng, count)),
        " ".join(words(rng, 2) * count),
    )
    return rng.choice(variants)


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced by new ones."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"w{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_vectors(shape: str, count: int, dim: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((count, dim))
    if shape == "clustered":
        return vectors[rng.integers(0, 30, count)] + 0.05 * vectors
    if shape == "uneven_lengths":
        return vectors * rng.lognormal(0, 1, (count, 1))
    if shape == "one_common_vector":
        vectors[rng.random(count) < 1 / 3] = vectors[0]
    return vectors


def documents(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_duplicate_groups(
    texts: dict[int, str | None], width: int, threshold_pct: int = 80
) -> list[tuple]:
    """Return the expected near-duplicate group rows, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: make_shingles(text, width) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        if right_id not in components[left_id] and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right)):
            overlap = len(left & right)
            if overlap and 100 * overlap >= threshold_pct * (
                len(left) + len(right) - overlap
            ):
                merged = components[left_id] | components[right_id]
                components |= dict.fromkeys(merged, merged)
    return sorted(
        (i, len(shingle_sets[i]), min(components[i]), i == min(components[i]))
        for i in texts
    )


def tokenize_letters(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def brute_force_spelling_groups(
    occurrences, min_length: int = 7, min_count: int = 2, min_frequency_ratio: int = 10
) -> list[tuple]:
    """Return the expected spelling group rows by trying every single-character edit of every word."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word or "") >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skipped :])
            for i in range(len(word) + 1)
            for skipped in (0, 1)
        ]
        neighbors[word] = (
            {
                prefix + letter + suffix
                for prefix, suffix in splits
                for letter in alphabet
            }
            - {word}
        ) & counts.keys()
        most_frequent = min(
            neighbors[word],
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        corrections[word] = (
            most_frequent
            if counts.get(most_frequent, 0) >= min_frequency_ratio * n
            else None
        )

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if corrections[word] else word

    return sorted(
        (
            w,
            corrections[w],
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections[w]),
        )
        for w, n in counts.items()
    )


def brute_force_hard_negatives(
    rows: dict[int, tuple],
    anchor_stride: int,
    max_positives: int = 5,
    max_negatives: int = 10,
) -> list:
    """Return the expected hard negatives by scoring all rows, given as a mapping of ID to (vector, label)."""
    triplets = []
    for anchor in (vec_id for vec_id in rows if vec_id % anchor_stride == 0):
        vector, label = rows[anchor]
        scores = {
            other: sum(map(operator.mul, vector, rows[other][0]))
            for other in rows
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if rows[other][1] == label][
            :max_positives
        ]:
            positive_score = scores[positive]
            candidates = (
                other
                for other in ranked
                if 30 * positive_score <= 100 * scores[other] <= 90 * positive_score
            )
            for rank, negative in enumerate(
                [other for other in candidates if rows[other][1] != label][
                    :max_negatives
                ],
                1,
            ):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, scores[negative])
                )
    return sorted(triplets)
