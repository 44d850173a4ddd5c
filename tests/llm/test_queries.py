"""Test the queries and pipeline on realistic tables against reference SQL and held-out labels."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ledgerloom.llm import queries
from ledgerloom.llm.tables import SCHEMAS, read_table
from ledgerloom.sources.scratch import stage
from ledgerloom.sql_definitions import sql_definition
from tests.llm.support import table
from tests.support import collect_sorted_rows, run_queries_concurrently

QUERIES_WITH_SQL = [
    "license_report",
    "near_duplicate_groups",
    "nearest_embeddings",
    "archived_pages",
]
CLASSIFIER_QUERIES = {"toxicity_scores": "toxic", "quality_scores": "quality"}


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def copy_tables(source_dir, target_dir, transform):
    for name in SCHEMAS:
        arrow_table = transform(
            name, pq.read_table(Path(source_dir, f"{name}.parquet"))
        )
        pq.write_table(arrow_table, target_dir / f"{name}.parquet")
    return str(target_dir)


@pytest.fixture(scope="module")
def corpus(small_tables, tmp_path_factory):
    """Copy the small tables, duplicating every page under a new ID."""

    def duplicate_pages(name, arrow_table):
        if name != "pages":
            return arrow_table
        ids = pa.array(range(-len(arrow_table), 0), pa.int64())
        return pa.concat_tables(
            [arrow_table, arrow_table.set_column(0, arrow_table.field(0), ids)]
        )

    return copy_tables(small_tables, tmp_path_factory.mktemp("corpus"), duplicate_pages)


@pytest.fixture(scope="module")
def results(spark, corpus):
    names = [*QUERIES_WITH_SQL, "benchmark_leaks"]
    return run_queries_concurrently(
        spark, {name: getattr(queries, name) for name in names}, corpus
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_reference_sql(results, corpus, name):
    expected = run_sql(corpus, sql_definition(name))
    assert collect_sorted_rows(
        results[name].result().select(expected.column_names)
    ) == collect_sorted_rows(expected)


def test_flags_exactly_the_documents_containing_benchmark_items(results, corpus):
    sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    leaks = results["benchmark_leaks"].result()
    expected = collect_sorted_rows(run_sql(corpus, sql))
    assert (
        expected
        and collect_sorted_rows(leaks.filter(leaks["contaminated"]).select(["doc_id"]))
        == expected
    )


@pytest.mark.parametrize(
    ("name", "least_f1"), [("toxicity_scores", 0.88), ("quality_scores", 0.99)]
)
def test_classifier_meets_f1_threshold_on_held_out_labels(
    spark, large_tables, name, least_f1
):
    scores = getattr(queries, name)(spark, large_tables).toPandas()
    labels = pq.read_table(f"{large_tables}/labels.parquet").to_pandas()
    held_out = scores[scores.held_out].merge(labels)
    y_true = held_out[CLASSIFIER_QUERIES[name]]
    assert scores.doc_id.is_unique and scores.score.between(0, 1).all()
    assert (
        2
        * (held_out.predicted * y_true).sum()
        / (held_out.predicted.sum() + y_true.sum())
        >= least_f1
    )


def test_training_labels_exclude_held_out_documents(spark, small_tables):
    labels_df = queries.training_labels(spark, small_tables, "toxic")
    assert (
        labels_df.count()
        > 0
        == labels_df.where("crc32(string(doc_id)) % 5 = 0").count()
    )


def test_every_stage_takes_effect_and_handles_edge_case_rows(spark, small_tables):
    input_rows = collect_sorted_rows(read_table(spark, small_tables, "documents"))
    clean_text_sql = "SELECT text FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND toxic = 0"
    text = " ".join(
        reversed(
            max(
                run_sql(small_tables, clean_text_sql)["text"].to_pylist(), key=len
            ).split()
        )
    )
    edge_case_rows = [
        (None, text),
        (1000, None),
        (1001, ""),
        (1002, text),
        (1002, text),
    ]
    docs = table(spark, SCHEMAS["documents"], input_rows + edge_case_rows)
    columns, ids = docs.columns, [row[0] for row in input_rows + edge_case_rows]
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(run_stage(spark, docs, small_tables))
        previous_ids, ids = ids, [row.doc_id for row in docs.collect()]
        assert docs.columns == columns and set(ids) < set(previous_ids), name
    assert [ids.count(doc_id) for doc_id in (None, 1000, 1001, 1002)] == [1, 0, 0, 1]
    assert len(ids) > len(input_rows) / 2
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small_tables).collect()
    assert {piece.doc_id for piece in pieces} == set(ids)


def test_empty_tables_return_empty_results(spark, small_tables, tmp_path):
    empty_tables = copy_tables(
        small_tables, tmp_path, lambda _, arrow_table: arrow_table[:0]
    )
    queries_by_name = {
        name: getattr(queries, name)
        for name in [*QUERIES_WITH_SQL, *CLASSIFIER_QUERIES]
    }
    for name, future in run_queries_concurrently(
        spark, queries_by_name | {"run": corpus_pipeline.run}, empty_tables
    ).items():
        assert future.result().num_rows == 0, name
