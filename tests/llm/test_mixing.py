"""Test that temperature mixing meets its targets, respects its limits and uses no Python UDFs."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fivestack.llm.mixing import mix_sources
from tests.compare import get_physical_plan, collect_tuples
from tests.llm.corpus import create_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
SOURCES = ["web"] * 900 + ["books"] * 200 + [None] * 60 + ["rare"] * 20
ROWS = [(n, source, "w " * (5 + n % 11)) for n, source in enumerate(SOURCES)]
TOKENS_PER_SOURCE = sum(
    (Counter({source: len(text.split())}) for _, source, text in ROWS), Counter()
)


def collect_mixed_rows(spark, partitions=3, **options):
    return mix_sources(
        create_df(spark, DOCUMENTS_SCHEMA, ROWS, partitions), **options
    ).collect()


def count_sampled_tokens(rows) -> Counter:
    return sum((Counter({row.source: row.n_tokens}) for row in rows), Counter())


@pytest.fixture(scope="module")
def schedule(spark):
    return collect_mixed_rows(spark, budget=20_000, target_entropy=0.9, max_epochs=100)


def test_weights_are_temperature_scaled_to_target_entropy(schedule):
    weights = {row.source: row.weight for row in schedule}
    assert sum(weights.values()) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(
        0.9 * math.log(4)
    )
    exponent = math.log(weights["web"] / weights["rare"]) / math.log(
        TOKENS_PER_SOURCE["web"] / TOKENS_PER_SOURCE["rare"]
    )
    total = sum(size**exponent for size in TOKENS_PER_SOURCE.values())
    assert weights == pytest.approx(
        {source: size**exponent / total for source, size in TOKENS_PER_SOURCE.items()}
    )


def test_each_source_fills_its_quota_to_within_one_document(schedule):
    weights = {row.source: row.weight for row in schedule}
    for source, token_count in count_sampled_tokens(schedule).items():
        assert 0 <= round(20_000 * weights[source]) - token_count < 15


def test_epochs_are_permutations_of_blocks(schedule):
    rare_rows = sorted(
        (row for row in schedule if row.source == "rare"), key=lambda row: row.position
    )
    assert [row.epoch for row in rare_rows] == sorted(row.epoch for row in rare_rows)
    full_epochs = [
        [row for row in rare_rows if row.epoch == epoch]
        for epoch in range(rare_rows[-1].epoch)
    ]
    assert all(
        sorted(row.doc_id for row in epoch) == list(range(1160, 1180))
        for epoch in full_epochs
    )
    assert (
        len({tuple(dict.fromkeys(row.block for row in epoch)) for epoch in full_epochs})
        > 2
    )
    assert all(0 <= row.position <= 1 for row in schedule)


def test_sampling_does_not_depend_on_partitioning(spark, schedule):
    single_partition_rows = collect_mixed_rows(
        spark, 1, budget=20_000, target_entropy=0.9, max_epochs=100
    )
    assert {(r.doc_id, r.position) for r in single_partition_rows} == {
        (r.doc_id, r.position) for r in schedule
    }


def test_max_epochs_overrides_target_entropy_and_budget(spark):
    token_counts = count_sampled_tokens(
        collect_mixed_rows(spark, target_entropy=1.0, max_epochs=3)
    )
    assert (
        token_counts["rare"] == 3 * TOKENS_PER_SOURCE["rare"]
        and token_counts["web"] < TOKENS_PER_SOURCE["web"]
    )
    assert (
        count_sampled_tokens(collect_mixed_rows(spark, budget=10**9, max_epochs=2))
        == TOKENS_PER_SOURCE + TOKENS_PER_SOURCE
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = "w " * 100_000
    rows = [
        (1, "a", long_text),
        (1, "a", long_text),
        (2, "a", None),
        (None, None, long_text * 2),
        (3, "mute", ""),
    ]
    docs_df = create_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, epoch STRING, lot INT, stop INT",
        [(*r, "x", 7, 8) for r in rows],
    )
    result_df = mix_sources(docs_df)
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    selected_df = result_df.select(
        "doc_id", "n_tokens", "weight", "epoch", "lot", "stop"
    )
    assert Counter(collect_tuples(selected_df)) == {
        (1, 100_000, 0.5, 0, 7, 8): 2,
        (2, 0, 0.5, 0, 7, 8): 1,
        (None, 200_000, 0.5, 0, 7, 8): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            create_df(spark, DOCUMENTS_SCHEMA, []), tokens=F.length("text")
        ).count()
        == 0
    )
