import pytest

import corpus_pipeline
from feedworks import Warehouse
from feedworks.sources.scratch import materialize
from tests.llm.texts import documents, kept


@pytest.fixture(scope="module")
def clean(spark, medium):
    """Return four distinct non-toxic corpus texts with no benchmark overlap, and one benchmark text."""
    benchmark_texts = [
        row.text for row in spark.read.parquet(f"{medium}/benchmark.parquet").collect()
    ]
    df = spark.read.parquet(f"{medium}/documents.parquet").join(
        spark.read.parquet(f"{medium}/labels.parquet"), "doc_id"
    )
    df = df.filter("toxic = 0 AND quality = 1 AND n_chars BETWEEN 1500 AND 3000").sort(
        "doc_id"
    )
    texts = [
        row.text
        for row in df.collect()
        if not any(text[20:60] in row.text for text in benchmark_texts)
    ]
    return texts[:4], benchmark_texts[0]


def test_each_stage_drops_only_expected_rows(spark, medium, clean):
    (first, second, third, fourth), benchmark_text = clean
    valid_rows = [(1, first), (None, second), (3, "\n".join([third] * 200))]
    # The insults are synthetic test data.
    dropped_by_stage = {
        "language_id": [(4, None), (5, ""), (6, "12 345")],
        "toxicity": [(7, f"{fourth} {'stup1d idiot ' * 5}")],
        "near_duplicates": [(1, first), (8, first), (9, f"{first} and more")],
        "decontamination": [(10, f"{fourth}\n{benchmark_text}")],
    }
    docs = documents(spark, sum(dropped_by_stage.values(), valid_rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, medium))
        del dropped_by_stage[name]
        assert kept(docs) == sorted(
            sum(dropped_by_stage.values(), valid_rows), key=repr
        )
    assert {row.doc_id for row in pack(spark, docs, medium).collect()} == {1, None, 3}


def test_empty_source_returns_empty_plan(spark, small, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{small}/{name}.parquet")
        df.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    plan = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in plan.columns and not plan.collect()


def test_resumes_after_failure_and_restarts_on_input_change(
    spark, tmp_path, monkeypatch
):
    source = Warehouse(spark, str(tmp_path / "source"))
    checkpoint_dir = str(tmp_path / "stages")
    for name in ("documents", "labels", "benchmark"):
        source.replace(name, spark.range(6).toDF("doc_id"))
    calls, failing_stages = [], {3}

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            calls.append(divisor)
            if divisor in failing_stages:
                raise ConnectionError("executor lost")
            return docs.filter(docs.doc_id % divisor > 0)

        return f"multiples_of_{divisor}", stage

    def run():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, source.location, checkpoint_dir
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    with pytest.raises(ConnectionError):
        run()
    failing_stages.clear()
    assert (run(), run(), calls) == ([1, 5], [1, 5], [2, 3, 3])
    source.replace("documents", spark.range(8).toDF("doc_id"))
    assert (run(), calls) == ([1, 5, 7], [2, 3, 3, 2, 3])
