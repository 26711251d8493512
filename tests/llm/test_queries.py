"""Test the built-in queries and the corpus pipeline on small and empty tables."""

import hashlib
import html
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_edge_cases,
    collect_by_id,
    column,
    documents,
    random_text,
    token_ids,
    words,
)
from tests.llm.test_jaccard import (
    brute_force_similar_pairs,
    shingles,
    reference_component_labels,
)
from tests.llm.test_substrings import reference_removed_positions
from tests.support import assert_matches_sql, to_sorted_pandas, read_test_table
from twofold.llm import queries, queries_sql
from twofold.llm.extraction import BlockLabeller
from twofold.llm.token_counts import index_tokens
from twofold.runtime.storage import find, get_shared_folder
from twofold.sources.tables import load_table, create_small_table


@pytest.fixture(scope="module")
def texts(small):
    return read_test_table(small, "documents").sort_values("doc_id").text.tolist()


@pytest.fixture(scope="module")
def empty(spark, small, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "pages", "labels", "benchmark"):
        load_table(spark, small, name).limit(0).write.parquet(
            f"{tables_dir}/{name}.parquet"
        )
    return str(tables_dir)


@pytest.mark.parametrize(
    ("query", "sql", "unstated"),
    [
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION, []),
        (
            queries.language_model_scores,
            queries_sql.WORD_LIKELIHOODS,
            ["score", "perplexity"],
        ),
        (queries.license_labels, queries_sql.LICENSE_PHRASES, ["labels", "score"]),
        (
            queries.quality_rules,
            queries_sql.TEXT_MEASURES,
            ["kept", "n_removed_words", "n_removed_lines"],
        ),
    ],
    ids=["contamination", "likelihood", "licences", "rules"],
)
def test_query_matches_reference_sql(spark, small, query, sql, unstated):
    assert_matches_sql(query(spark, small).drop(*unstated), sql, small)


def test_jaccard_components(spark, small, texts):
    edges = brute_force_similar_pairs([shingles(text, 4) for text in texts], 0.85)
    actual = collect_by_id(queries.jaccard_components(spark, small))
    assert edges and column(actual, "component_id") == reference_component_labels(
        len(texts), edges
    )


def test_substring_digests(spark, small, texts):
    actual = collect_by_id(queries.substring_dedup(spark, small))
    for text, removed, row in zip(
        texts, reference_removed_positions(texts, 20), actual.values(), strict=True
    ):
        expected_text = " ".join(
            word for pos, word in enumerate(words(text)) if pos not in removed
        )
        assert row["kept_sha256"] == hashlib.sha256(expected_text.encode()).hexdigest()


def test_main_text_matches_article_element(spark, medium):
    for page in (
        to_sorted_pandas(queries.main_text(spark, medium))
        .merge(read_test_table(medium, "pages"))
        .itertuples()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        paragraphs = (
            html.unescape(re.sub("<[^>]*>", "", fragment)).split()
            for fragment in article.split("<p>")
        )
        assert page.text == "\n\n".join(
            " ".join(paragraph) for paragraph in paragraphs if paragraph
        )
        assert page.n_chars == len(page.text)


def test_predicts_quality_for_held_out_documents(spark, medium):
    scores = to_sorted_pandas(queries.quality_scores(spark, medium))
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(read_test_table(medium, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9


def test_packing_uses_minimum_number_of_sequences(spark, small, texts):
    pieces = to_sorted_pandas(queries.packed_pieces(spark, small))
    ids = [[*token_ids(t), 0] for t in texts]
    for row in pieces.itertuples():
        expected_ids = np.array(
            ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(expected_ids)
    assert pieces.sequence_id.nunique() == -(-sum(map(len, ids)) // 2048)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(14)
    first, second, third, benchmark_text = (random_text(rng, 120) for _ in range(4))
    texts = [
        first,
        f"{first} again",
        f"{second} {first}",
        f"{third} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    with_edge_cases(documents(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = create_small_table(
        spark, [(1, benchmark_text)], "item_id LONG, text STRING"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = collect_by_id(corpus_pipeline.run(spark, str(tmp_path)))
    actual = {
        doc_id: np.frombuffer(row["ids"], "<u4").tolist()
        for doc_id, row in packed.items()
    }
    assert actual == {0: [*token_ids(first), 0], 2: [*token_ids(second), 0]}
    assert not find(spark, f"{get_shared_folder(spark)}/scratch-*")


def test_empty_tables_produce_empty_results(spark, empty):
    jobs = (
        queries.language_model_scores,
        queries.license_labels,
        queries.quality_scores,
    )
    pages = load_table(spark, empty, "pages")
    results = [
        *(job(spark, empty) for job in (*jobs, corpus_pipeline.run)),
        index_tokens(load_table(spark, empty, "documents")),
        BlockLabeller(layouts=5, steps=1).fit(pages).transform(pages),
    ]
    assert [result.count() for result in results] == [0] * len(results)
