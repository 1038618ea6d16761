import random
from collections import Counter

import pytest

import corpus_pipeline
from tabloom.llm import queries
from tabloom.llm.dataflow import stored
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
    write_tables,
)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        documents=documents(spark, []),
        pages=documents(spark, [], "page_id BIGINT, url STRING, html STRING"),
        benchmark=documents(spark, [], "item_id BIGINT, text STRING"),
        labels=documents(spark, [], "doc_id BIGINT, toxic INT"),
    )


def test_each_stage_drops_expected_rows(spark, tmp_path):
    rng = random.Random(18)
    clean = [
        (
            i,
            generate_text(rng, rng.randint(60, 200)),
            "en",
            rng.choice(["code", "news", "web"]),
        )
        for i in range(200)
    ]
    benchmark_text = generate_text(rng, 30)
    # Synthetic, deliberately corrupted texts.
    low_quality = [
        (1000 + i, " ".join(words(rng, 4) * 30).upper(), "en", "web") for i in range(30)
    ]
    duplicates = [
        (2000 + doc_id, text + " indeed" * (doc_id % 2), "en", "web")
        for doc_id, text, *_ in clean[:10]
    ]
    contaminated = [
        (3000 + i, f"{generate_text(rng, 100)} {benchmark_text}", "en", "news")
        for i in range(5)
    ]
    docs = documents(
        spark, clean + low_quality + duplicates + contaminated + make_edge_case_rows()
    )
    data_dir = write_tables(
        tmp_path,
        benchmark=documents(
            spark, [(1, benchmark_text)], "item_id BIGINT, text STRING"
        ),
    )

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    ids = [
        Counter(row.doc_id for row in result.select("doc_id").collect())
        for result in results
    ]
    assert ids[0] - ids[1] == Counter([*range(1000, 1030), 9001, 9002, 9003, None])
    assert ids[1] - ids[2] == Counter([*range(2000, 2010), 9006, None])
    assert ids[2] - ids[3] == Counter(range(3000, 3005))
    assert set(ids[4]) <= set(ids[3]) and ids[4] != ids[3]
    assert ids[5] == ids[4] and set(
        collect_multiset(results[5], "shard", "slot").values()
    ) == {1}
