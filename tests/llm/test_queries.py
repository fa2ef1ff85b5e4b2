"""Test corpus reports on a realistic dataset using reference SQL or held-out accuracy."""

import duckdb
import pytest

from fivestack.llm import queries, queries_sql
from fivestack.llm.tables import load
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["nearest_embeddings", "archived_pages", "near_duplicate_groups"]
)
def test_report_matches_reference_sql(spark, regular, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{regular}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    actual = getattr(queries, name)(spark, regular).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "query, truth, is_right",
    [
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_documents_are_classified_correctly(
    spark, regular, query, truth, is_right
):
    held_out_df = (
        query(spark, regular)
        .filter("held_out")
        .join(load(spark, regular, truth), "doc_id")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", f"avg(int({is_right}))"
    ).first()
    assert count > 50 and accuracy >= 0.97
