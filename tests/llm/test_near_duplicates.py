import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docketry.llm import components
from docketry.llm import near_duplicates as operator
from docketry.llm.near_duplicates import drop_near_duplicates, near_duplicates
from docketry.llm.queries import near_duplicate_classes, read_table
from docketry.llm.rare_shingles import rare_shingle_groups
from docketry.llm.shingles import count_shared_shingles, shingle_hashes
from docketry.llm.sketches import EMPTY_BIN, Banding, sketch_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    make_corpus,
    generate_random_words,
    shingle_set,
)
from tests.support import assert_rows_equal, make_df


def reference_near_duplicates(rows, threshold_pct):
    shingle_sets = {
        doc_id: shingle_set(text) for doc_id, text in rows if doc_id is not None
    }

    def is_similar(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        )

    roots = reference_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for word in generate_random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


@pytest.fixture
def placed(monkeypatch):
    """Capture the tiles passed to each verification call, with blocks capped at 64 documents."""
    monkeypatch.setattr(operator, "BLOCK_WEIGHT", 64 * operator.DOCUMENT_WEIGHT)
    original_verify = operator._verified_links
    captured_tiles = []
    monkeypatch.setattr(
        operator,
        "_verified_links",
        lambda df, **kwargs: captured_tiles.append(df) or original_verify(df, **kwargs),
    )
    return captured_tiles


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "A\n", "É ", "é\u00a0", "\x00", "longerthan8", "\t"])
        ),
        min_size=1,
    )
)
def test_shingles_match_python_reference(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    shingle_sets = [shingle_set(text) for text in texts]
    assert np.diff(shingle_hashes(pa.array(texts), 5)[1]).tolist() == [
        len(shingles) for shingles in shingle_sets
    ]
    assert count_shared_shingles(pa.array(texts), 5).tolist() == [
        [len(left & right) for right in shingle_sets] for left in shingle_sets
    ]


@pytest.mark.parametrize("union", [10, 200, 5000])
def test_sketches_have_no_empty_bins_and_estimate_jaccard_similarity(union):
    trials, set_size = 300, union * 9 // 10
    elements = np.random.default_rng(1).integers(0, 2**64, (trials, union), np.uint64)
    offsets = np.arange(trials + 1) * set_size
    left, right = (
        sketch_sets(subset.ravel(), offsets, 192)
        for subset in (elements[:, :set_size], elements[:, -set_size:])
    )
    agreement = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all() and (
        sketch_sets(elements[0, :1], np.array([0, 1]), 192) != EMPTY_BIN
    ).all()
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() < 1.15 * (0.8 * 0.2 / 192) ** 0.5


def test_rejects_banding_too_coarse_for_threshold():
    with pytest.raises(ValueError, match="more bands"):
        Banding().sure_agreements(0.3)


def test_sample_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    assert_rows_equal(
        near_duplicate_classes(spark, sample), reference_near_duplicates(rows, 85)
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    words = generate_random_words(random.Random(2), 49)
    at_threshold = [(20, " ".join(words[:24])), (21, "\n".join(words[:21]).upper())]
    below_threshold = [(22, " ".join(words[24:49])), (23, " ".join(words[24:45]))]
    rows = [
        *EDGE_CASE_TEXTS,
        *at_threshold,
        *below_threshold,
        (24, EDGE_CASE_TEXTS[3][1] + " more"),
        (25, "TWICE the  same row "),
    ]
    expected = reference_near_duplicates(rows, 85)
    assert {
        (21, 17, 20, False),
        (23, 17, 23, True),
        (25, 1, 6, False),
        (2, 0, 2, True),
    } <= set(expected)
    assert_rows_equal(near_duplicates(make_corpus(spark, rows), 0.85), expected)


@pytest.mark.parametrize("direct_stray_blocks", [0, 1000])
def test_splitting_groups_into_many_blocks_preserves_links(
    spark, monkeypatch, direct_stray_blocks
):
    monkeypatch.setattr(operator, "DIRECT_STRAY_BLOCKS", direct_stray_blocks)
    monkeypatch.setattr(operator, "BLOCK_WEIGHT", 12 * operator.DOCUMENT_WEIGHT)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 0)
    rng = random.Random(3)
    variants = [generate_random_words(rng, 100)]
    for _ in range(120):
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.choice([1, 1, 2]))
        )
    rng.shuffle(variants)
    rows = list(enumerate(map(" ".join, variants)))
    assert_rows_equal(
        near_duplicates(make_corpus(spark, rows), 0.85),
        reference_near_duplicates(rows, 85),
    )


def test_near_duplicates_and_boilerplate_scale_linearly(spark, placed):
    rng = random.Random(4)
    original, boilerplate = (
        " ".join(generate_random_words(rng, size)) for size in (200, 60)
    )
    rows = [(doc_id, f"{original} {doc_id}") for doc_id in range(1000)]
    rows += [
        (doc_id, " ".join([boilerplate, *generate_random_words(rng, 90)]))
        for doc_id in range(1000, 3000)
    ]
    documents = make_corpus(spark, rows)

    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert_rows_equal(deduplicated.select("doc_id"), zip([0, *range(1000, 3000)]))
    intra_block_tiles, *cross_block_tiles = placed
    assert (
        not cross_block_tiles and intra_block_tiles.filter("doc_id >= 1000").isEmpty()
    )
    assert (
        intra_block_tiles.groupBy("anchor", "tile")
        .count()
        .filter("count > 80")
        .isEmpty()
    )


def test_templated_documents_below_threshold_scale_linearly(spark, placed):
    rng = random.Random(5)
    template = generate_random_words(rng, 200)
    rows = [(doc_id, " ".join([*template, str(doc_id)])) for doc_id in range(500)]
    rows += [
        (doc_id, " ".join(template[:180] + generate_random_words(rng, 20)))
        for doc_id in range(500, 2000)
    ]
    rows += [(doc_id + 1500, text + " again") for doc_id, text in rows[500:520]]

    result = near_duplicates(make_corpus(spark, rows), 0.85)
    assert_rows_equal(
        result.select("doc_id", "component_id"),
        enumerate([*[0] * 500, *range(500, 2000), *range(500, 520)]),
    )
    assert sum(tiles.count() for tiles in placed[1:]) < len(rows)


def test_similar_pairs_share_rare_shingle_group_led_by_smaller_document(
    spark, full_probe
):
    rng = random.Random(6)
    words = generate_random_words(rng, 60)
    word_slices = (words[rng.randrange(6) : rng.randrange(20, 60)] for _ in range(150))
    rows = [
        (i % 140, " ".join(apply_random_edits(rng, word_slice, i % 2)))
        for i, word_slice in enumerate(word_slices)
    ]
    rows += [
        (200, " ".join(words[-24:])),
        (201, " ".join(words[-21:])),
        (202, "short"),
        (203, "SHORT"),
        (204, ""),
    ]
    members = rare_shingle_groups(
        make_df(spark, "doc_id bigint, text string", rows), 5, Fraction(85, 100)
    ).collect()
    anchors = {
        doc_id: {row.anchor for row in members if row.doc_id == doc_id}
        for doc_id, _ in rows
    }
    leader_anchors = {
        doc_id: {row.anchor for row in members if row.doc_id == doc_id and row.leads}
        for doc_id, _ in rows
    }

    docs_by_size = sorted(
        ((doc_id, shingle_set(text)) for doc_id, text in rows),
        key=lambda row: len(row[1]),
    )
    similar_pairs = [
        (a, b)
        for (a, x), (b, y) in combinations(docs_by_size, 2)
        if 100 * len(x & y) >= 85 * len(x | y)
    ]
    assert len(similar_pairs) > 100 and {(201, 200), (202, 203)} <= set(similar_pairs)
    assert (
        all(
            leader_anchors[smaller] & anchors[larger]
            for smaller, larger in similar_pairs
        )
        and not anchors[204]
    )


def test_empty_input(spark):
    assert near_duplicates(make_corpus(spark, [])).isEmpty()
