"""Tests for the toxicity and quality classifiers: held-out accuracy, features, training and edge cases."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector

from snapledger.llm.classifiers import sample_labelled_examples
from snapledger.llm.frames import read_table
from snapledger.llm.quality import (
    Condition,
    QualityModel,
    fit_quality,
    fit_lasso_logistic,
    extract_tree_rules,
)
from snapledger.llm.queries import quality_scores, toxicity_scores
from snapledger.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from snapledger.llm.toxicity import (
    count_ngrams,
    fit_toxicity,
    select_significant_ngrams,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, insulting, junk, prose
from tests.support.tables import (
    collect_dicts,
    create_df,
    get_physical_plan,
    read_rows,
    collect_sorted_tuples,
)

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"


def scores(model, df) -> list[float]:
    return [
        score
        for _, score in collect_sorted_tuples(
            df.select("doc_id", model.score().alias("score"))
        )
    ]


def reference_ngram_counts(text: str, lengths=(4, 5, 6, 7, 8)) -> Counter:
    """Count the occurrences of each hashed character n-gram in a text."""
    counts = Counter()
    for word in (f"\0{word}\0" for word in re.findall(r"\w+", text.lower())):
        for ngram in (
            word[i : i + n] for n in lengths for i in range(len(word) - n + 1)
        ):
            hash_value = 1
            for character in ngram:
                hash_value = (hash_value + ord(character)) * 0xD6E8FEB86659FD93 % 2**64
            counts[hash_value >> 16] += 1
    return counts


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    generators = [prose, prose, insulting, junk] * 60
    labels = [
        (doc_id, int(generator is insulting), int(generator is not junk))
        for doc_id, generator in enumerate(generators)
    ]
    docs_df = documents(
        spark, [generator(rng, rng.choice((20, 60, 400))) for generator in generators]
    )
    return docs_df.selectExpr(
        "*", "1 AS label", "2 AS features", "3 AS statistics"
    ), create_df(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def toxicity(training):
    return fit_toxicity(*training)


@pytest.fixture(scope="module")
def quality(training):
    return fit_quality(*training)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold", "least_recall"),
    [
        (toxicity_scores, "toxic", 1, 3, 0.7, 0.88),
        (quality_scores, "quality", 0, 5, 0.3, 0.99),
    ],
)
def test_held_out_recall_and_false_positive_rate(
    spark, data_root, query, label, fold, folds, threshold, least_recall
):
    dataset_dir = str(data_root / "sf0.1")
    rows = collect_dicts(query(spark, dataset_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        row["doc_id"] for row in read_rows(dataset_dir, "documents")
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % folds == fold)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    true_labels = {
        row["doc_id"]: row[label] for row in read_rows(dataset_dir, "labels")
    }
    confusion_matrix = Counter(
        (true_labels.get(row["doc_id"]), row["predicted"])
        for row in rows
        if row["held_out"]
    )
    assert confusion_matrix[1, 1] >= least_recall * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


@pytest.mark.parametrize(
    ("query", "fold", "folds"), [(toxicity_scores, 1, 3), (quality_scores, 0, 5)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, data_dir, tmp_path, query, fold, folds
):
    is_held_out = f"int(crc32(string(doc_id)) % {folds} = {fold})"
    flipped_labels = [
        f"{label} ^ {is_held_out} AS {label}" for label in ("toxic", "quality")
    ]
    read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", *flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    after, before = (
        dict(collect_sorted_tuples(query(spark, path), "doc_id", "score"))
        for path in (str(tmp_path), data_dir)
    )
    assert after == pytest.approx(before)


def test_log_ratios_and_scores_match_reference(spark, training, toxicity):
    examples_df = sample_labelled_examples(*training, "toxic", 1000)
    doc_frequencies = {0: Counter(), 1: Counter()}
    class_sizes = Counter()
    expected = {}
    for row in collect_dicts(examples_df):
        doc_frequencies[row["label"]].update(reference_ngram_counts(row["text"]).keys())
        class_sizes[row["label"]] += 1
    priors = {label: size / class_sizes.total() for label, size in class_sizes.items()}
    for ngram in doc_frequencies[1]:
        counts = {label: doc_frequencies[label][ngram] for label in priors}
        log_likelihood_ratio = sum(
            n * math.log(n / sum(counts.values()) / priors[label])
            for label, n in counts.items()
            if n
        )
        log_count_ratio = math.log(
            (counts[1] / priors[1] + 4) / (counts[0] / priors[0] + 4)
        )
        if log_count_ratio > 0 and log_likelihood_ratio >= 5:
            expected[ngram] = log_count_ratio
    actual = select_significant_ngrams(
        count_ngrams(examples_df, toxicity.lengths), priors[1], 5
    )
    assert dict(zip(*actual.to_pydict().values())) == pytest.approx(expected) and set(
        toxicity.grams
    ) == set(expected)

    rng = random.Random(5)
    weights = dict(zip(toxicity.grams, toxicity.weights))
    texts = [prose(rng, 50), insulting(rng, 50), "nitwit " * 9]
    weighted_sums = [
        sum(
            weights.get(ngram, 0) * min(n, 4)
            for ngram, n in reference_ngram_counts(text).items()
        )
        for text in texts
    ]
    expected_scores = [
        1 / (1 + math.exp(-toxicity.intercept - value)) for value in weighted_sums
    ]
    assert scores(toxicity, documents(spark, texts)) == pytest.approx(expected_scores)


def test_significant_ngrams_are_not_truncated_by_rank(spark):
    counts_df = spark.range(60_000).selectExpr(
        "id AS gram", "10 + id % 7 AS toxic", "0L AS clean"
    )
    assert len(select_significant_ngrams(counts_df, 0.1, 5)) == 60_000


def test_extracted_rules_match_rows_reaching_each_tree_node(spark):
    rng = random.Random(6)
    points = [
        [rng.uniform(-1, 1) * 10 ** rng.randint(-9, 9) for _ in STATISTIC_NAMES]
        for _ in range(400)
    ]
    labelled_points = [
        (point, float((point[0] > 0) ^ (abs(point[12]) < 1) ^ (rng.random() < 0.2)))
        for point in points
    ]
    examples_df = create_df(spark, labelled_points, "point array<double>, label double")
    examples_df = examples_df.withColumn("features", array_to_vector("point"))
    tree = DecisionTreeClassifier(maxDepth=4, leafCol="leaf").fit(examples_df)
    predictions = collect_dicts(tree.transform(examples_df).select("point", "leaf"))
    rules = list(extract_tree_rules(tree))

    def matches_rule(rule, row: dict) -> bool:
        return all(
            (row["point"][STATISTIC_NAMES.index(name)] > threshold) == is_above
            for name, is_above, threshold in rule
        )

    leaf_counts_per_rule = [
        Counter(row["leaf"] for row in predictions if matches_rule(rule, row))
        for rule in rules
    ]
    leaf_counts = Counter(row["leaf"] for row in predictions)
    assert len(rules) == tree.numNodes - 1 and all(
        counts.items() <= leaf_counts.items() for counts in leaf_counts_per_rule
    )
    assert all(
        {leaf: count} in leaf_counts_per_rule for leaf, count in leaf_counts.items()
    )


@pytest.mark.parametrize("noise", [0, 0.1, 0.5])
def test_lasso_solution_satisfies_optimality_conditions(noise):
    rng = np.random.default_rng(7)
    points = rng.random((3000, 4))
    features = np.column_stack(
        [points[:, i % 4] > threshold for i, threshold in enumerate(rng.random(80))]
    )
    labels = (features[:, 0] & features[:, 1]) ^ (rng.random(3000) < noise)
    weights, intercept = fit_lasso_logistic(features, labels, penalty=2)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features
    is_nonzero = weights != 0
    assert (
        abs(residuals.sum()) < 0.01
        and np.abs(gradient).max() < 2.01
        and is_nonzero.sum() < 60
    )
    assert gradient[is_nonzero] == pytest.approx(
        -2 * np.sign(weights[is_nonzero]), abs=0.01
    )


def test_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")],
        "doc_id bigint, text string",
    )
    label_rows = [
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (3, None, 0),
        (4, 7, 0),
        (5, 1, 0),
        (None, 1, 0),
    ]
    sample_df = sample_labelled_examples(
        docs_df, create_df(spark, label_rows, LABELS_SCHEMA), "toxic", 10
    )
    assert collect_sorted_tuples(sample_df, "doc_id", "label", "text") == [
        (1, 1.0, "b"),
        (2, 0.0, ""),
    ]
    assert (
        sample_labelled_examples(
            docs_df, create_df(spark, label_rows, LABELS_SCHEMA), "toxic", 1
        ).count()
        == 1
    )


def test_ngram_counts_match_reference(spark):
    rng = random.Random(2)
    examples = [
        (prose(rng, 30), 0.0),
        (insulting(rng, 30), 1.0),
        ("Née, NÉE-née 😀 a", 1.0),
        ("", 0.0),
    ]
    examples.append((prose(rng, 60_000), 0.0))
    expected: dict[str, list[int]] = {}
    for text, label in examples:
        padded_words = {f" {word} " for word in re.findall(r"\w+", text.lower())}
        for ngram in {
            word[i : i + n]
            for word in padded_words
            for n in (2, 5)
            for i in range(len(word) - n + 1)
        }:
            expected.setdefault(ngram, [0, 0])[label == 0] += 1
    counts_df = count_ngrams(
        create_df(spark, examples, "text string, label double"), (2, 5)
    )
    assert collect_sorted_tuples(counts_df, "toxic", "clean") == sorted(
        map(tuple, expected.values())
    )


def test_detects_insult_at_any_offset_in_long_text(spark, toxicity):
    long_text = prose(random.Random(3), 150_000)
    # At one of these offsets the insult spans a character window boundary.
    offsets = [0, *range(2**18 - 12, 2**18, 3), len(long_text)]
    texts = [
        long_text,
        *(
            f"{long_text[:offset]} NITWIT, numbskull {long_text[offset:]}"
            for offset in offsets
        ),
    ]
    clean_score, *toxic_scores = scores(toxicity, documents(spark, texts))
    assert clean_score < 0.1 and min(toxic_scores) > 0.9
    assert toxic_scores == pytest.approx([toxic_scores[0]] * len(offsets))


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = documents(spark, ["Go go go on.\nGo go go on.\n\n$5 é", None])
    text_stats, null_stats = collect_dicts(
        docs_df.orderBy("doc_id")
        .select(compute_text_statistics("text").alias("of"))
        .select("of.*")
    )
    char_counts = {
        "capitals": 2,
        "small_letters": 15,
        "digits": 1,
        "white_space": 10,
        "punctuation": 2,
        "symbols": 1,
    }
    expected = {name: count / 31 for name, count in char_counts.items()}
    expected |= {
        "words": 10,
        "word_length": 2.2,
        "short_words": 1,
        "top_word": 0.4,
        "doubled_words": 0.2,
    }
    expected |= {"repeated_words": 0.5, "repeated_triples": 2 / 8}
    expected |= {
        "line_length": 29 / 3,
        "sentence_lines": 2 / 3,
        "repeated_lines": 1 / 3,
    }
    assert text_stats == pytest.approx(expected)
    assert null_stats == dict.fromkeys(STATISTIC_NAMES, 0)


def test_rules_are_compiled_into_one_expression(spark):
    is_short = Condition("words", False, 2)
    is_mostly_uppercase = Condition("capitals", True, 0.5)
    model = QualityModel(
        {(is_short,): -1.0, (is_mostly_uppercase, is_short): -2.0}, 1.5
    )
    docs_df = documents(spark, ["one two three", "ONE TWO THREE", "one two", "ONE TWO"])
    assert scores(model, docs_df) == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in (1.5, 1.5, 0.5, -1.5)]
    )
    assert str(model).splitlines() == [
        "+1.50",
        "-2.00 if capitals > 0.5 and words <= 2",
        "-1.00 if words <= 2",
    ]
    assert (
        get_physical_plan(docs_df.filter(model.score() > 0.5)).count("statistics(") == 1
    )


def test_sparse_quality_model_separates_unseen_junk_from_prose(spark, quality):
    rng = random.Random(4)
    actual = scores(
        quality,
        documents(
            spark, [generator(rng, 100) for generator in [prose] * 20 + [junk] * 20]
        ),
    )
    assert min(actual[:20]) > 0.7 and max(actual[20:]) < 0.3
    assert 0 < len(quality.weights) < 40 and all(
        1 <= len(rule) <= 3 for rule in quality.weights
    )


def test_rules_do_not_depend_on_partitioning(training, quality):
    docs_df, labels_df = training
    assert fit_quality(docs_df.repartition(7), labels_df.repartition(3)) == quality


@pytest.mark.parametrize("name", ["toxicity", "quality"])
def test_edge_case_scores_do_not_depend_on_other_rows_in_batch(request, spark, name):
    model = request.getfixturevalue(name)
    actual = scores(
        model,
        documents(spark, [*EDGE_CASE_TEXTS, *reversed(EDGE_CASE_TEXTS)]).coalesce(1),
    )
    assert (
        actual == actual[::-1]
        and actual[0] == actual[1]
        and all(0 <= score <= 1 for score in actual)
    )
    assert scores(model, documents(spark, [None, ""]).coalesce(1)) == actual[:2]
    assert scores(model, documents(spark, [])) == []


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([1, 1], 3 / 4), ([0, 0, 1], 2 / 5)]
)
def test_predicts_prior_when_training_data_has_no_signal(spark, fit, labels, expected):
    label_rows = [(doc_id, label, label) for doc_id, label in enumerate(labels)]
    model = fit(
        documents(spark, [None] * len(labels)),
        create_df(spark, label_rows, LABELS_SCHEMA),
    )
    assert scores(model, documents(spark, ["any text", None])) == pytest.approx(
        [expected] * 2
    )
