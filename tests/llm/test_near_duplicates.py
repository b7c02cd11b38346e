"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from devicebook.llm import jobs
from devicebook.llm.near_duplicates import linking
from devicebook.llm.near_duplicates.classes import classify_near_duplicates
from devicebook.llm.near_duplicates.sampling import weighted_minhash
from devicebook.llm.near_duplicates.settings import NearDuplicateSettings
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    random_text,
    force_distributed_execution,
)
from tests.support import (
    reference_connected_components,
    recorded_tasks,
    read_input_rows,
)


def reference_duplicate_classes(texts, settings):
    shingle_counts = {}
    for text in set(texts.values()):
        words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
    doc_freq = Counter(
        shingle for counts in shingle_counts.values() for shingle in counts
    )
    smoothing = settings.idf_smoothing
    idf = {
        shingle: 1 + math.log((len(shingle_counts) + smoothing) / (count + smoothing))
        for shingle, count in doc_freq.items()
    }
    weights = {
        text: {key: (1 + math.log(tf)) * idf[key] for key, tf in counts.items()}
        for text, counts in shingle_counts.items()
    }
    shared_shingles = {
        text: {shingle for shingle in counts if doc_freq[shingle] > 1}
        for text, counts in shingle_counts.items()
    }
    totals = {text: sum(tf_idf.values()) for text, tf_idf in weights.items()}
    edges = [(text, text) for text in shingle_counts]
    for left, right in combinations(shingle_counts, 2):
        intersection = sum(
            min(weights[left][key], weights[right][key])
            for key in shared_shingles[left] & shared_shingles[right]
        )
        if intersection and intersection >= settings.cutoff * (
            totals[left] + totals[right] - intersection
        ):
            edges.append((left, right))
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text].append(doc_id)
    clusters = [
        [doc_id for text in members for doc_id in ids_by_text[text]]
        for members in reference_connected_components(edges)
    ]
    return {doc_id: min(members) for members in clusters for doc_id in members}


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled_texts():
    """Return clusters near the similarity threshold, an edit chain with dissimilar ends, and texts sharing a passage."""
    rng = random.Random(0)
    passage = random_text("passage", 60)
    chain = [random_text("chain", 100)]
    texts = [
        apply_random_edits(random_text(cluster_id, 120), rng, rng.randrange(4))
        for cluster_id in range(12)
        for _ in range(8)
    ]
    for _ in range(60):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    texts += (
        chain
        + [f"{passage} {random_text(i + 0.5, 60)}" for i in range(30)]
        + [texts[0]] * 50
    )
    texts += [
        "Two words",
        "two, WORDS!",
        "two more words",
        "?",
        "!",
        "la " * 40,
        "la " * 44,
        "la " * 6,
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("seed", range(4))
def test_minhash_collision_rate_approximates_weighted_jaccard(seed):
    rng = np.random.default_rng(seed)
    features = np.arange(150, dtype=np.uint64)
    left_weights = rng.uniform(0.1, 12, 150)
    right_weights = left_weights * rng.lognormal(0, 0.2 + 0.4 * seed, 150)
    signatures = [
        weighted_minhash(features, weights.astype(np.float32), 4096)
        for weights in (left_weights, right_weights)
    ]
    similarity = (
        np.minimum(left_weights, right_weights).sum()
        / np.maximum(left_weights, right_weights).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_small_blocks_and_tiles_do_not_miss_duplicates(
    spark, tangled_texts, monkeypatch
):
    settings = NearDuplicateSettings(
        idf_smoothing=1, block_bytes=20_000, chunk_shingles=500
    )
    second_pass = linking._tiles_with_outsiders
    calls = []
    monkeypatch.setattr(
        linking,
        "_tiles_with_outsiders",
        lambda *args: calls.append(args) or second_pass(*args),
    )
    documents = make_documents_df(spark, tangled_texts.items())
    with force_distributed_execution(spark):
        actual = collect_by_doc_id(
            classify_near_duplicates(documents, settings), "class_id", "is_kept"
        )
    expected = reference_duplicate_classes(tangled_texts, settings)
    assert actual == {
        doc_id: (class_id, class_id == doc_id) for doc_id, class_id in expected.items()
    }
    assert calls and 50 < len(set(expected.values())) < 120


def test_idf_downweights_common_passages(spark):
    passage = random_text("passage", 100)
    suffixes = [random_text(i, 8) for i in range(60)]
    texts = [f"{passage} {suffix}" for suffix in suffixes] + [
        f"{random_text('rare', 100)} {suffix}" for suffix in suffixes[:2]
    ]
    classified_df = classify_near_duplicates(
        make_documents_df(spark, enumerate(texts)),
        NearDuplicateSettings(idf_smoothing=0),
    )
    assert collect_by_doc_id(classified_df.filter("NOT is_kept"), "class_id") == {
        61: 60
    }


def test_large_cluster_is_merged_without_shuffling_all_pairs(spark):
    rng = random.Random(0)
    base_text = random_text("base", 200)
    num_docs = 3000
    documents = make_documents_df(
        spark, enumerate(apply_random_edits(base_text, rng, 1) for _ in range(num_docs))
    )
    with recorded_tasks(spark) as tasks:
        class_ids = collect_by_doc_id(
            classify_near_duplicates(
                documents, NearDuplicateSettings(chunk_shingles=50_000)
            ),
            "class_id",
        )
    assert set(class_ids.values()) == {0}
    assert sum(task.sent for task in tasks) < 100 * num_docs


def test_near_duplicate_job_matches_brute_force(spark, shop_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_input_rows(shop_dir, "documents")
    }
    expected = reference_duplicate_classes(texts, NearDuplicateSettings())
    assert (
        collect_by_doc_id(jobs.near_duplicate_classes(spark, shop_dir), "class_id")
        == expected
    )
    assert len(set(expected.values())) < len(set(texts.values()))
