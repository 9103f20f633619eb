"""Test SimHash fingerprints and the anchor search against brute-force reference implementations."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from postpulse.llm import anchors, queries
from postpulse.llm.simhash import drop_near_duplicates, near_duplicates
from postpulse.session import unless_set
from tests.llm.corpus import (
    make_documents,
    reference_connected_components,
    make_text,
    read,
    table,
    with_clashing_columns,
)
from tests.support import rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = Counter(
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hashes.items() if h >> bit & 1) > len(shingles)
    )


def expected_components(fingerprints, distance=4):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= distance
    )
    return reference_connected_components(fingerprints, edges)


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return (value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))) % 2**64


def run_anchor_search(spark, values, distance):
    """Run the anchor search on unsigned fingerprints and return the connected components and edge count."""
    signed_df = table(
        spark,
        "fingerprint bigint",
        [(value - (value >> 63 << 64),) for value in values],
        partitions=3,
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in anchors.find_near_duplicate_edges(signed_df, distance).collect()
    ]
    return reference_connected_components(values, edges), len(edges)


def test_query_matches_brute_force(spark, sample):
    fingerprints = {
        doc["doc_id"]: reference_simhash(doc["text"])
        for doc in read(sample, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(expected_components(fingerprints).items())
    ]
    assert (
        rows(
            queries.near_copies(spark, sample), "doc_id", "fingerprint", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
def test_anchor_search_is_exact_at_hamming_distance_threshold(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    bit_ranges = [range(64), range(31), range(31, 62), range(54, 64)]
    neighbours = [
        flip_random_bits(
            rng, centre, distance + rng.randint(0, 1), rng.choice(bit_ranges)
        )
        for centre in centres
    ]
    values = {*centres, *neighbours}
    assert run_anchor_search(spark, values, distance)[0] == expected_components(
        {value: value for value in values}, distance
    )


def test_tiling_skewed_anchors_preserves_components(spark, monkeypatch):
    for name, size in {
        "CROWD": 2,
        "TILE_HOMES": 100,
        "TILE_VISITORS": 150,
        "LINKS_IN_MEMORY": 8,
    }.items():
        monkeypatch.setattr(anchors, name, size)
    rng = random.Random(1)
    # All fingerprints share the upper segment and differ too much in the lower one, so only skewed anchors can link them.
    centres = [0x1234_5678 << 32 | rng.getrandbits(31) for _ in range(250)]
    values = {
        *centres,
        *(flip_random_bits(rng, centre, 4, range(31)) for centre in centres),
    }
    with unless_set(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "2000"}):
        assert run_anchor_search(spark, values, 4)[0] == expected_components(
            {value: value for value in values}
        )


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    values = {sum(1 << bit for bit in bits) for bits in combinations(range(64), 2)}
    components, edge_count = run_anchor_search(spark, values, 4)
    assert set(components.values()) == {3} and edge_count <= 8 * len(values)


def test_edge_case_rows_are_deduplicated_to_one_per_component(spark, any_size):
    long_text = make_text(1, 70_000)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b\tÉ"),
        (5, "a  B É"),
        (6, "a b é"),
        (7, long_text + " end"),
        (8, long_text),
    ]
    extra_rows = [(4, "A b\tÉ"), (6, "a b É"), (None, "alone")]
    docs = with_clashing_columns(
        table(spark, "documents", input_rows + extra_rows, partitions=2)
    )
    actual = near_duplicates(docs).collect()
    assert Counter((row.doc_id, row.fingerprint % 2**64) for row in actual) == Counter(
        (doc_id, reference_simhash(text)) for doc_id, text in input_rows + extra_rows
    )
    assert Counter((row.component_id, row.component_size) for row in actual) == {
        (None, 1): 1,
        (1, 3): 3,
        (4, 4): 4,
        (6, 1): 1,
        (7, 2): 2,
    }
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and rows(deduplicated, "doc_id") == [
        (None,),
        (1,),
        (4,),
        (6,),
        (7,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicates(make_documents(spark, []))) == []
