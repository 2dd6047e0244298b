import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.samples import (
    CLASHING_NAMES,
    make_corpus,
    apply_random_edits,
    make_random_text,
    stored,
    collect_sorted_tuples,
    words_of,
)
from txscore.llm.bag_minhash import compute_signatures
from txscore.llm.components import connected_components
from txscore.llm.corpus import CheckpointScope
from txscore.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from txscore.llm.queries import near_duplicates


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_duplicate_classes(rows):
    bags, inverted_index = [], defaultdict(list)
    for row_index, (_, text) in enumerate(rows):
        words = words_of(text) or [text or ""]
        bags.append(
            Counter(
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            )
        )
        for shingle in bags[-1]:
            inverted_index[shingle].append(row_index)
    overlaps = Counter()
    for shingle, row_indices in inverted_index.items():
        for left, right in itertools.combinations(row_indices, 2):
            overlaps[left, right] += min(bags[left][shingle], bags[right][shingle])
    sizes = [bag.total() for bag in bags]
    similar_pairs = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap)
    ]
    edges = [(rows[a][0], rows[b][0]) for a, b in similar_pairs]
    return brute_force_components([doc_id for doc_id, _ in rows], edges)


@pytest.mark.parametrize("weights", [(1, 1), (1, 3), (5, 6), (40, 100)])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(weights):
    match_rates = []
    for seed in range(30):
        elements = np.sort(np.random.default_rng(seed).integers(-(2**62), 2**62, 30))
        left, right = compute_signatures(
            [np.repeat(elements[:25], weights[0]), np.repeat(elements[5:], weights[1])],
            400,
        )
        match_rates.append(np.mean(left == right))
    similarity = 20 * min(weights) / (20 * max(weights) + 5 * sum(weights))
    assert np.mean(match_rates) == pytest.approx(similarity, abs=0.015)
    assert np.std(match_rates) == pytest.approx(
        np.sqrt(similarity * (1 - similarity) / 400), rel=0.4
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [
        np.sort(np.random.default_rng(size).integers(0, 500, size))
        for size in (1, 7, 300, 20_000)
    ]
    assert np.array_equal(
        compute_signatures(bags, 160),
        np.vstack([compute_signatures([bag], 160) for bag in bags]),
    )


def test_connected_components_of_path_star_and_random_graphs(spark, many_partitions):
    rng = random.Random(0)
    edges = [
        *itertools.pairwise(range(200)),
        *((2000, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    with CheckpointScope() as checkpoints:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(5), checkpoints
        ).collect()
    assert sorted(actual) == sorted(
        brute_force_components(set(itertools.chain(*edges)), edges).items()
    )


def test_clusters_match_all_pairs_comparison(spark):
    base = make_random_text(1, 150)
    passage = make_random_text(2, 60)
    chain = make_random_text(3, 400).split()
    long_text = make_random_text(4, 30_000)
    texts = [apply_random_edits(base, seed, seed % 5 + 1) for seed in range(80)] + [
        base
    ] * 40
    texts += [
        f"{passage} {make_random_text(100 + seed, 4 + seed)}" for seed in range(30)
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 100),
        base.upper().replace(" ", ", "),
        "one two",
        "One, two!",
        "one",
    ]
    texts += [
        make_random_text(5, 44),
        make_random_text(5, 54),
        make_random_text(6, 43),
        make_random_text(6, 54),
        "ha " * 50,
        "ha " * 55,
        "ha " * 500,
    ]
    texts += [None, "", "?!", "...", "?!"]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -10))
    rows += [
        rows[0],
        (1000, make_random_text(7, 50)),
        (1000, make_random_text(8, 50)),
        (1001, make_random_text(8, 51)),
    ]
    clusters_df = cluster_near_duplicates(
        make_corpus(spark, [*rows, (None, base)]), tile_shingles=2048
    )
    assert sorted(collect_sorted_tuples(clusters_df, "doc_id", "class_id")) == sorted(
        brute_force_duplicate_classes(rows).items()
    )


def test_keeps_one_row_per_cluster(spark):
    text = make_random_text(1, 200)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 1, 1)),
        (5, make_random_text(2, 200)),
        (6, None),
        (None, "x"),
    ]
    deduped_df = drop_near_duplicates(make_corpus(spark, rows))
    assert deduped_df.columns == ["doc_id", "text", *CLASHING_NAMES]
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        rows[1],
        rows[3],
        rows[4],
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, tables):
    expected = brute_force_duplicate_classes(
        stored(tables, "documents", "doc_id", "text")
    )
    assert sorted(collect_sorted_tuples(near_duplicates(spark, tables))) == [
        (a, b, a != b) for a, b in sorted(expected.items())
    ]
